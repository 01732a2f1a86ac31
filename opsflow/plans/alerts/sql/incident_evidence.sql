WITH alerts AS {{readable_webhooks}},
lines AS (
    SELECT a.message_id, list(l.line ORDER BY l.ts DESC, l.line)[1:20] AS newest
    FROM alerts a
    JOIN pod_logs l ON l.namespace = a.namespace
                   AND l.ts > a.received_at - INTERVAL 10 MINUTE AND l.ts <= a.received_at
    WHERE contains(l.line, 'error') OR contains(l.line, 'ERROR')
    GROUP BY a.message_id
),
readings AS (
    SELECT a.message_id, s.metric, s.labels, arg_max(s.value, s.ts) AS value
    FROM (SELECT *, unnest(pods) AS pod FROM alerts) a
    JOIN {{labelled_samples}} s
      ON coalesce(s.tags['namespace'], '') = a.namespace AND coalesce(s.tags['pod'], '') = a.pod
     AND s.ts > a.received_at - INTERVAL 5 MINUTE AND s.ts <= a.received_at
    WHERE s.tags['container'] <> ''
    GROUP BY ALL
),
figures AS (
    SELECT message_id,
           sum(value) FILTER (metric = 'container_memory_working_set_bytes') AS memory_bytes,
           sum(value) FILTER (metric = 'kube_pod_container_status_restarts_total') AS restarts
    FROM readings
    GROUP BY message_id
)
SELECT message_id, alert_name, namespace, pods, coalesce(newest, []) AS log_lines, memory_bytes, restarts
FROM alerts LEFT JOIN lines USING (message_id) LEFT JOIN figures USING (message_id)
