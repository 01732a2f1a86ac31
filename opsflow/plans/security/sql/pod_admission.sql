WITH as_stored AS {{pod_policy_scan}},
filled AS (
    SELECT * FROM cluster_objects WHERE kind <> 'Pod' OR coalesce(namespace, '') NOT IN ('default', 'claims-app')
    UNION ALL
    SELECT * REPLACE (
        list_concat([{key: 'managed-by', value: 'platform-team'}, {key: 'namespace', value: namespace}], labels) AS labels,
        struct_update(pod, containers := [
            CASE WHEN c IS NOT NULL THEN struct_update(
                c, cpu_limit := coalesce(c.cpu_limit, '500m'), memory_limit := coalesce(c.memory_limit, '256Mi')) END
            FOR c IN pod.containers]) AS pod)
    FROM cluster_objects WHERE kind = 'Pod' AND namespace IN ('default', 'claims-app')
),
defaulted AS (WITH cluster_objects AS (FROM filled) FROM {{pod_policy_scan}})
SELECT uid, d.namespace, d.name, coalesce(changed, false) AS mutated,
       NOT bool_or(d.result = 'fail') AS admitted,
       coalesce(list(policy ORDER BY policy) FILTER (d.result = 'fail'), []) AS failed_policies,
       coalesce(list(policy ORDER BY policy) FILTER (d.result = 'skip'), []) AS skipped_policies,
       coalesce(list(policy ORDER BY policy) FILTER (d.result = 'pass' AND s.result = 'fail'), []) AS repaired_policies,
       'Denied by ' || string_agg(policy, ', ' ORDER BY policy) FILTER (d.result = 'fail') AS message
FROM defaulted d JOIN as_stored s USING (uid, policy) LEFT JOIN {{pod_defaults}} USING (uid)
GROUP BY 1, 2, 3, 4
