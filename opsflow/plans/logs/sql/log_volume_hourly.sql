SELECT namespace, pod,
       date_trunc('hour', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hour_end,
       count(*) AS line_count
FROM pod_logs
GROUP BY ALL
