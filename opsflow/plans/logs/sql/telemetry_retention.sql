WITH classes(data_class, retention_days) AS (
    VALUES ('metrics', 7), ('application_logs', 30), ('security_logs', 90), ('security_events', 90)
),
records AS (
    SELECT 'metrics' AS data_class, ts FROM metric_samples
    UNION ALL SELECT if(namespace = 'security', 'security_logs', 'application_logs'), ts FROM pod_logs
    UNION ALL SELECT 'security_events', ts FROM security_events
)
SELECT data_class, retention_days,
       count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_dropped,
       min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ts::DATE >= DATE '2026-07-15' - retention_days AS kept
      FROM classes LEFT JOIN records USING (data_class))
GROUP BY ALL
