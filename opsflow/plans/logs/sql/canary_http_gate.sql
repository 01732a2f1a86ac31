SELECT namespace,
       app,
       release,
       count(*) AS requests,
       avg((status < 500)::INT) AS success_rate,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       coalesce(success_rate >= 0.99 AND p99_ms <= 500, false) AS passed
FROM {{logged_requests}}
WHERE release IS NOT NULL
GROUP BY namespace, app, release
