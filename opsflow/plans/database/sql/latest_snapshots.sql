SELECT * FROM db_snapshots QUALIFY captured_at = max(captured_at) OVER (PARTITION BY instance)
