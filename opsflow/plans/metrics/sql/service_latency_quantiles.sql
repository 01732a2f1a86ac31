WITH sums AS (
    SELECT coalesce(tags['service'], '') AS service, tick,
           TRY_CAST(tags['le'] AS DOUBLE) AS bound, sum(rate) AS total
    FROM {{five_minute_rates}}
    WHERE metric = 'http_request_duration_seconds_bucket'
      AND (tags['le'] = '+Inf' OR isfinite(TRY_CAST(tags['le'] AS DOUBLE)))
    GROUP BY ALL
),
lists AS (
    SELECT service, tick, list(bound ORDER BY bound) AS bounds, list(raised ORDER BY bound) AS totals
    FROM (SELECT *, max(total) OVER (PARTITION BY service, tick ORDER BY bound) AS raised FROM sums)
    GROUP BY ALL
),
quantiles AS (
    SELECT service, tick, q,
           len(list_filter(totals, lambda total: total < q * totals[-1])) + 1 AS i,
           CASE WHEN i > 1 THEN bounds[i - 1] ELSE 0 END AS low,
           CASE WHEN i > 1 THEN totals[i - 1] ELSE 0 END AS below,
           CASE WHEN isfinite(bounds[-1]) OR totals[-1] = 0 OR len(bounds) < 2 THEN NULL
                WHEN i = len(bounds) THEN low
                ELSE low + (bounds[i] - low) * (q * totals[-1] - below) / (totals[i] - below)
           END * 1000 AS ms
    FROM (SELECT *, unnest([0.95, 0.99]::DOUBLE[]) AS q FROM lists)
)
SELECT service, tick, max(ms) FILTER (q = 0.95) AS p95_ms, max(ms) FILTER (q = 0.99) AS p99_ms
FROM quantiles
GROUP BY ALL
