WITH runs AS (SELECT uid, namespace, created_at, canary.* FROM cluster_objects WHERE kind = 'AnalysisRun'),
readings AS (
    SELECT c.uid, c.t, s.labels, arg_max(s.value, s.us) AS value
    FROM (SELECT *, epoch_us(created_at) + unnest([0, 30000000, 60000000]) AS t FROM runs) c
    JOIN {{labelled_samples}} s
      ON s.tags['condition'] = 'true' AND coalesce(s.tags['namespace'], '') = c.namespace
     AND starts_with(coalesce(s.tags['pod'], ''), c.deployment)
     AND s.us > c.t - 300000000 AND s.us <= c.t
    WHERE s.metric = 'kube_pod_status_ready'
    GROUP BY ALL
),
passes AS (SELECT uid, t FROM readings GROUP BY uid, t HAVING min(value) >= 1),
verdicts AS (
    SELECT uid, namespace, release, weight, count(t)::INT AS checks_passed, count(t) = 3 AS passed
    FROM runs LEFT JOIN passes USING (uid)
    GROUP BY ALL
)
SELECT *,
       release IS NOT NULL AND bool_and(passed) OVER same
           AND list_has_all(list(weight) OVER same, [10, 30]) AS promoted
FROM verdicts
WINDOW same AS (PARTITION BY namespace, release)
