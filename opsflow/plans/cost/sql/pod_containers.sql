-- Every pod's containers, with their requests as numbers.
WITH units(suffix, factor) AS (
    VALUES ('', 1e0), ('m', 1e-3), ('k', 1e3), ('M', 1e6), ('G', 1e9), ('T', 1e12),
           ('Ki', 2 ** 10), ('Mi', 2 ** 20), ('Gi', 2 ** 30), ('Ti', 2 ** 40)
),
parts AS (
    SELECT *,
           regexp_extract(c.cpu_request, '^([0-9.]+)([A-Za-z]*)$', ['number', 'suffix']) AS cpu,
           regexp_extract(c.memory_request, '^([0-9.]+)([A-Za-z]*)$', ['number', 'suffix']) AS mem
    FROM (SELECT uid, namespace, name, pod.deployment, unnest(pod.containers) AS c,
                 generate_subscripts(pod.containers, 1) AS place
          FROM cluster_objects
          WHERE kind = 'Pod')
)
SELECT uid, namespace, name AS pod_name, deployment, c.name AS container, place,
       TRY_CAST(cpu.number AS DOUBLE) * cu.factor AS cores,
       TRY_CAST(mem.number AS DOUBLE) * mu.factor AS bytes
FROM parts
LEFT JOIN units cu ON cu.suffix = cpu.suffix
LEFT JOIN units mu ON mu.suffix = mem.suffix
