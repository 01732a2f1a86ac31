WITH pods AS (
    SELECT uid, label_set,
           [e FOR e IN [{key: 'managed-by', value: 'platform-team'}, {key: 'namespace', value: namespace}]
              IF NOT map_contains(tags, e.key)] AS added,
           coalesce([c FOR c IN pod.containers IF c IS NOT NULL], []) AS stated
    FROM {{live_objects}}
    WHERE kind = 'Pod' AND namespace IN ('default', 'claims-app')
)
SELECT uid,
       [concat(e.key, '=', e.value) FOR e IN list_sort(label_set || added)] AS label_pairs,
       [{name: c.name,
         cpu_request: coalesce(c.cpu_request, '100m'), memory_request: coalesce(c.memory_request, '128Mi'),
         cpu_limit: coalesce(c.cpu_limit, '500m'), memory_limit: coalesce(c.memory_limit, '256Mi')}
        FOR c IN stated] AS containers,
       len(added) > 0 OR len([c FOR c IN stated
           IF c.cpu_request || c.memory_request || c.cpu_limit || c.memory_limit IS NULL]) > 0 AS changed
FROM pods
