WITH RECURSIVE links AS (
    SELECT DISTINCT namespace, runtime.pod, runtime.peer_namespace, runtime.peer_pod
    FROM security_events
    WHERE runtime.kind = 'connect' AND runtime.peer_namespace IS NOT NULL AND runtime.peer_pod IS NOT NULL
),
paths(namespace, pod, hops) AS (
    SELECT namespace, pod, 0 FROM {{detect_threats}} WHERE priority = 'CRITICAL' AND pod IS NOT NULL
    UNION
    SELECT l.peer_namespace, l.peer_pod, p.hops + 1
    FROM paths p JOIN links l USING (namespace, pod)
    WHERE p.hops < (SELECT count(DISTINCT (peer_namespace, peer_pod)) FROM links)
)
SELECT namespace, pod, min(hops) AS hops FROM paths GROUP BY ALL
