SELECT *,
       coalesce(tags['namespace'], '') AS namespace,
       coalesce(tags['pod'], '') AS pod_name,
       coalesce(tags['container'], '') AS container,
       if(metric = 'container_cpu_usage_seconds_total', 'cpu', 'memory') AS resource,
       if(value < lag(value) OVER in_order, value, value - lag(value) OVER in_order) AS gained,
       (us - lag(us) OVER in_order) / 1e6 AS elapsed
FROM {{labelled_samples}}
WHERE metric IN ('container_cpu_usage_seconds_total', 'container_memory_working_set_bytes')
WINDOW in_order AS (PARTITION BY metric, labels ORDER BY us)
