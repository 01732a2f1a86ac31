SELECT p.namespace,
       p.pod.deployment,
       [e.value FOR e IN p.labels IF e.key = 'team'][-1] AS team,
       [e.value FOR e IN p.labels IF e.key = 'env'][-1] AS env,
       [e.value FOR e IN p.labels IF e.key = 'product'][-1] AS product,
       (epoch_us(least(p.deleted_at, TIMESTAMPTZ '2026-07-15 00:00:00+00'))
            - epoch_us(greatest(p.created_at, TIMESTAMPTZ '2026-07-08 00:00:00+00'))) / 3600e6 AS hours,
       hours * (coalesce(r.cores * n.price.cpu_hour, 0) + coalesce(r.gib * n.price.gib_hour, 0)) AS cost
FROM cluster_objects p
LEFT JOIN (SELECT uid, sum(cores) AS cores, sum(bytes) / 2 ** 30 AS gib
           FROM {{pod_containers}} GROUP BY uid) r ON r.uid = p.uid
LEFT JOIN (SELECT name, price FROM cluster_objects WHERE kind = 'Node') n ON n.name = p.pod.node
WHERE p.kind = 'Pod' AND hours > 0
