SELECT snapshot_id, instance, captured_at, max_connections,
       coalesce(len([s FOR s IN sessions IF s.pid IS NOT NULL]), 0) AS current_connections,
       (round(1000 * current_connections / nullif(max_connections, 0))::BIGINT * 0.1)::DECIMAL(18, 1)
           AS pct_used
FROM db_snapshots
