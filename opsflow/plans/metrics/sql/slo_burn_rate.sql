WITH picked AS (
    SELECT *, 3600 AS span_s, 30 AS step_s FROM {{labelled_samples}} WHERE metric = 'http_request_total'
)
SELECT service,
       tick,
       sum(rate) FILTER (tags['status'] LIKE '5__') / sum(rate) / 0.001 AS burn_rate,
       CASE WHEN burn_rate >= 14.4 THEN 'red' WHEN burn_rate >= 1 THEN 'yellow' ELSE 'green' END AS band
FROM (SELECT *, coalesce(tags['service'], '') AS service FROM {{window_rates}})
WHERE tick <= TIMESTAMPTZ '2026-07-15 00:00:00+00'
GROUP BY GROUPING SETS ((service, tick), (tick))
HAVING burn_rate IS NOT NULL AND sum(rate) > 0
