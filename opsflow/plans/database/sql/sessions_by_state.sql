SELECT snapshot_id, instance, captured_at, s.state, count(*) AS connections,
       round(max(epoch_us(captured_at) - epoch_us(s.state_change)) / 1000000)::BIGINT AS max_age_seconds
FROM (SELECT snapshot_id, instance, captured_at, unnest(sessions) AS s FROM db_snapshots)
WHERE s.datname = 'claims'
GROUP BY ALL
