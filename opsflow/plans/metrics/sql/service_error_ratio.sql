WITH picked AS (
    SELECT *, 120 AS span_s, 30 AS step_s FROM {{labelled_samples}} WHERE metric = 'http_request_total'
)
SELECT coalesce(tags['service'], '') AS service,
       tick,
       sum(rate) AS request_rate,
       sum(rate) FILTER (tags['status'] LIKE '5__') / nullif(sum(rate), 0) AS error_ratio
FROM {{window_rates}}
GROUP BY ALL
