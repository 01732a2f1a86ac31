WITH picked AS (
    SELECT *, 30 * 86400 AS span_s, 3600 AS step_s
    FROM {{labelled_samples}}
    WHERE metric = 'http_request_total'
)
SELECT service,
       tick,
       sum(increase) AS requests,
       sum(increase) FILTER (tags['status'] LIKE '5__') AS errors,
       1 - errors / requests AS availability,
       (0.001 - errors / requests) * 43200 AS budget_minutes,
       CASE WHEN availability >= 0.999 THEN 'green' WHEN availability >= 0.995 THEN 'yellow' ELSE 'red' END
           AS band
FROM (SELECT *, coalesce(tags['service'], '') AS service FROM {{window_rates}})
WHERE tick <= TIMESTAMPTZ '2026-07-15 00:00:00+00'
GROUP BY GROUPING SETS ((service, tick), (tick))
HAVING errors IS NOT NULL AND requests > 0
