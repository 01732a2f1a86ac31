SELECT 'server_errors' AS search_name, ts, namespace, pod, line
FROM {{logged_requests}}
WHERE namespace = 'default' AND status >= 500
UNION ALL
SELECT 'store_responses', ts, namespace, pod, line
FROM {{json_log_lines}}
WHERE (doc ->> '$.type') = 'response'
UNION ALL
SELECT 'build_access', ts, namespace, pod, line
FROM {{json_log_lines}}
WHERE json_type(doc, '$.auth.display_name') = 'VARCHAR'
  AND contains(doc ->> '$.auth.display_name', 'build')
