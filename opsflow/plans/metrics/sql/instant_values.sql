SELECT metric, labels AS series, tick, value, sampled_at
FROM {{current_values}}
WHERE metric = 'container_memory_working_set_bytes' AND tags['container'] <> ''
   OR metric = 'node_cpu_seconds_total' AND tags['mode'] = 'idle'
   OR metric = 'http_request_total' AND tags['status'] LIKE '5__'
   OR metric = 'pg_stat_activity_count'
