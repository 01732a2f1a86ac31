SELECT r.rule, r.severity, r.hold_minutes, labels AS series, tick, value
FROM {{current_values}}
JOIN (VALUES ('vault_core_unsealed', 'store_sealed', 'critical', 1),
             ('vault_expire_num_leases', 'lease_count', 'warning', 10),
             ('vault_raft_leader_lastContact_mean', 'no_leader', 'critical', 2),
             ('pg_replication_lag_seconds', 'replica_lag', 'warning', 2),
             ('scheduler_heartbeat', 'scheduler_stopped', 'critical', 5)
     ) r(metric, rule, severity, hold_minutes) USING (metric)
WHERE CASE r.rule WHEN 'store_sealed' THEN value = 0
                  WHEN 'lease_count' THEN value > 10000
                  WHEN 'no_leader' THEN value > 1000
                  WHEN 'replica_lag' THEN value > 5
                  WHEN 'scheduler_stopped' THEN value < 1 END
