WITH sums AS (
    SELECT metric,
           coalesce(array_to_string([p FOR p IN string_split(labels, ',') IF p NOT LIKE 'le=%'], ','), '') AS series,
           tick, TRY_CAST(tags['le'] AS DOUBLE) AS bound, sum(rate) AS total
    FROM {{five_minute_rates}}
    WHERE ends_with(metric, '_seconds_bucket')
      AND (tags['le'] = '+Inf' OR isfinite(TRY_CAST(tags['le'] AS DOUBLE)))
    GROUP BY ALL
),
lists AS (
    SELECT metric, series, tick, list(bound ORDER BY bound) AS bounds, list(raised ORDER BY bound) AS totals
    FROM (SELECT *, max(total) OVER (PARTITION BY metric, series, tick ORDER BY bound) AS raised FROM sums)
    GROUP BY ALL
),
quantiles AS (
    SELECT metric, series, tick, 0.99 * totals[-1] AS wanted,
           len(list_filter(totals, lambda total: 0.99 * totals[-1] - total >= 0.99e-9 * totals[-1])) + 1 AS i,
           CASE WHEN i > 1 THEN bounds[i - 1] ELSE 0 END AS low,
           CASE WHEN i > 1 THEN totals[i - 1] ELSE 0 END AS below,
           CASE WHEN isfinite(bounds[-1]) OR totals[-1] = 0 OR len(bounds) < 2 THEN NULL
                WHEN i = len(bounds) THEN low
                ELSE low + (bounds[i] - low) * least((wanted - below) / (totals[i] - below), 1)
           END * 1000 AS ms
    FROM lists
)
SELECT metric, series, min(tick) AS first_at, max(tick) AS last_at, max(ms) AS worst_p99_ms
FROM (SELECT *, epoch_us(tick) - 30000000 * row_number() OVER (PARTITION BY metric, series ORDER BY tick) AS run
      FROM quantiles WHERE ms > 500.000001)
GROUP BY metric, series, run
