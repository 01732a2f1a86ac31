WITH uses AS (
    SELECT labels, namespace, pod_name, container, resource,
           if(resource = 'cpu', sum(gained) / ((max(us) - min(us)) / 1e6), avg(value)) AS used
    FROM {{container_readings}}
    GROUP BY labels, namespace, pod_name, container, resource
),
specs AS (
    SELECT * FROM {{pod_containers}} QUALIFY place = min(place) OVER (PARTITION BY uid, container)
)
SELECT namespace,
       deployment,
       sum(used) FILTER (resource = 'cpu') AS cpu_cores,
       sum(used) FILTER (resource = 'memory') AS memory_bytes,
       sum(used) FILTER (resource = 'cpu' AND cores > 0)
           / sum(cores) FILTER (resource = 'cpu' AND cores > 0) AS cpu_efficiency,
       sum(used) FILTER (resource = 'memory' AND bytes > 0)
           / sum(bytes) FILTER (resource = 'memory' AND bytes > 0) AS memory_efficiency,
       coalesce(cpu_efficiency < 0.2 OR memory_efficiency < 0.2, false) AS flagged
FROM uses JOIN specs USING (namespace, pod_name, container)
WHERE used IS NOT NULL
GROUP BY namespace, deployment
