SELECT instance, r.client_addr, count(*) AS readings, max(captured_at) AS latest_at,
       first(r.sent_lsn - r.replay_lsn ORDER BY captured_at DESC, r.sent_lsn - r.replay_lsn DESC)
           AS latest_lag_bytes,
       max(r.sent_lsn - r.replay_lsn) AS worst_lag_bytes
FROM (SELECT instance, captured_at, unnest(replicas) AS r FROM db_snapshots)
WHERE r.sent_lsn IS NOT NULL AND r.replay_lsn IS NOT NULL
GROUP BY instance, r.client_addr
