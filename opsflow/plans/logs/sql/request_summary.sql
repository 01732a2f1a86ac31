SELECT namespace,
       app,
       count(*) AS requests,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000 AS duration_s,
       requests / nullif(duration_s, 0) AS requests_per_s,
       avg(if(method = 'GET', status <> 200, status >= 400)::INT) AS error_rate,
       quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       coalesce(p95_ms < 30000 AND error_rate < 0.05, false) AS passed
FROM {{logged_requests}}
GROUP BY namespace, app
