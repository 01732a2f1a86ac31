WITH live AS {{live_objects}},
selectors AS (SELECT uid, namespace, waiver.* FROM live WHERE kind = 'PolicyException'),
waivers AS (
    SELECT s.uid, s.namespace, s.policies, m.label_set
    FROM selectors s JOIN {{selector_matches}} m ON m.selector IS NOT DISTINCT FROM s.selector
),
tested AS (
    SELECT uid, namespace, name, label_set, notes['policy/exempt'] AS exempt, unnest([
        ('require-labels', namespace IN ('default', 'claims-app'),
         tags['team'] <> '' AND tags['cost-centre'] <> ''),
        ('require-resource-limits', namespace IN ('default', 'claims-app'),
         coalesce(len([c FOR c IN pod.containers
                         IF coalesce(c.cpu_limit, '') = '' OR coalesce(c.memory_limit, '') = '']), 0) = 0),
        ('require-non-root', namespace = 'default',
         coalesce(len([c FOR c IN pod.containers IF c.run_as_non_root IS NOT TRUE]), 0) = 0),
        ('block-hostpath', true, coalesce(len([v FOR v IN pod.volumes IF v.host_path IS NOT NULL]), 0) = 0)
    ]) AS test
    FROM live
    WHERE kind = 'Pod'
)
SELECT t.uid, t.namespace, t.name, t.test[1] AS policy,
       CASE WHEN min(w.uid) IS NOT NULL THEN 'skip'
            WHEN t.test[1] = 'require-resource-limits' AND t.exempt = 'true' THEN 'skip'
            WHEN t.test[3] THEN 'pass'
            ELSE 'fail' END AS result,
       min(w.uid) AS exception_uid
FROM tested t
LEFT JOIN (SELECT *, unnest(policies) AS waived FROM waivers) w
       ON w.namespace = t.namespace AND w.label_set IS NOT DISTINCT FROM t.label_set AND w.waived = t.test[1]
WHERE t.test[2]
GROUP BY t.uid, t.namespace, t.name, t.test, t.exempt
