-- The sorted durations behind each row of the approximate daily percentiles.
SELECT namespace, log_date, list(duration_ms ORDER BY duration_ms) AS durations
FROM (SELECT *, ts::DATE AS log_date FROM {{logged_requests}})
WHERE duration_ms IS NOT NULL
GROUP BY GROUPING SETS ((namespace, log_date), (log_date))
