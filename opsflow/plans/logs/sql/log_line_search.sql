SELECT 'errors' AS search_name, ts, pod, container, line
FROM pod_logs
WHERE namespace = 'default' AND (contains(line, 'error') OR contains(line, 'ERROR'))
UNION ALL
SELECT 'backend_activity', ts, pod, container, line
FROM pod_logs
WHERE namespace = 'default' AND app = 'backend' AND NOT contains(line, 'GET /health')
