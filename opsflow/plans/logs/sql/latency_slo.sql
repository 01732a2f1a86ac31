SELECT namespace,
       app,
       count(*) AS requests,
       count(*) FILTER (duration_ms < 500) AS fast_requests,
       fast_requests / requests AS fast_share,
       1000 * fast_requests >= 999 * requests AS slo_met
FROM {{logged_requests}}
WHERE path = '/claims' AND duration_ms IS NOT NULL
GROUP BY namespace, app
