-- The sorted observations behind each approximate size recommendation.
SELECT r.namespace, p.pod.deployment, r.container, r.resource, list(observed ORDER BY observed) AS sorted
FROM (SELECT *, if(resource = 'cpu', gained / elapsed, value) AS observed FROM {{container_readings}}) r
JOIN cluster_objects p ON p.kind = 'Pod' AND p.namespace = r.namespace AND p.name = r.pod_name
WHERE r.container <> '' AND observed IS NOT NULL
GROUP BY ALL
