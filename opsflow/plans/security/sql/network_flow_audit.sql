WITH live AS {{live_objects}},
policies AS (SELECT namespace, netpol.* FROM live WHERE kind = 'NetworkPolicy'),
pods AS (SELECT namespace, name, label_set FROM live WHERE kind = 'Pod'),
selectors AS (
    SELECT selector FROM policies UNION SELECT unnest([a.peer_selector FOR a IN allows]) FROM policies
),
matches AS {{selector_matches}},
flows AS (
    SELECT DISTINCT e.event_id, e.namespace, e.runtime.peer_namespace, e.runtime.remote_port AS port,
           e.runtime.protocol, coalesce(s.label_set, []) AS own, coalesce(t.label_set, []) AS peer
    FROM security_events e
    LEFT JOIN pods s ON s.namespace = e.namespace AND s.name = e.runtime.pod
    LEFT JOIN pods t ON t.namespace = e.runtime.peer_namespace AND t.name = e.runtime.peer_pod
    WHERE e.runtime.kind = 'connect'
),
ends AS (
    SELECT 'Egress' AS direction, * FROM flows
    UNION ALL
    SELECT 'Ingress', event_id, peer_namespace, namespace, port, protocol, peer, own FROM flows
),
governed AS (
    SELECT e.*, p.allows
    FROM ends e
    JOIN policies p ON p.namespace = e.namespace AND list_contains(p.directions, e.direction)
    JOIN matches m ON m.selector IS NOT DISTINCT FROM p.selector AND m.label_set IS NOT DISTINCT FROM e.own
),
denied AS (
    SELECT event_id, direction FROM governed
    EXCEPT
    SELECT g.event_id, g.direction
    FROM (SELECT *, unnest(allows) AS a FROM governed) g
    JOIN matches m ON m.selector IS NOT DISTINCT FROM a.peer_selector
                  AND m.label_set IS NOT DISTINCT FROM g.peer
    WHERE a.direction = g.direction
      AND (a.peer_namespace IS NULL OR a.peer_namespace = g.peer_namespace)
      AND (a.port IS NULL OR a.port = g.port)
      AND (a.protocol IS NULL OR a.protocol = g.protocol)
)
SELECT *, egress_allowed AND ingress_allowed AS allowed
FROM (SELECT event_id,
             event_id NOT IN (SELECT event_id FROM denied WHERE direction = 'Egress') AS egress_allowed,
             event_id NOT IN (SELECT event_id FROM denied WHERE direction = 'Ingress') AS ingress_allowed
      FROM flows)
