SELECT remote_ip, remote_port, count(DISTINCT event_id) AS connections,
       count(DISTINCT [namespace, pod]) AS pods, min(ts) AS first_seen, max(ts) AS last_seen,
       CASE WHEN remote_ip = '10.4.0.10' THEN 'allowed_address'
            WHEN remote_port IN (5432, 6379, 9090, 443, 80) THEN 'allowed_port'
            ELSE 'unexpected' END AS verdict
FROM (SELECT event_id, ts, namespace, runtime.* FROM security_events)
WHERE kind = 'connect' AND app = 'backend' AND container IS NOT NULL
GROUP BY remote_ip, remote_port
