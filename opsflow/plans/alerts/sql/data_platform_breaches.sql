WITH holding AS (
    SELECT *
    FROM {{infrastructure_gauge_breaches}}
    WHERE rule IN ('replica_lag', 'scheduler_stopped')
    UNION ALL
    SELECT 'dag_failed', 'critical', 1, s.labels, s.tick, s.value
    FROM {{current_values}} s
    SEMI JOIN (SELECT * FROM {{ten_minute_rates}} WHERE metric = 'dag_run_duration_failed' AND changes > 0) f
      ON f.tick = s.tick AND coalesce(f.tags['dag_id'], '') = coalesce(s.tags['dag_id'], '')
    WHERE s.metric = 'dag_run_duration_success' AND s.value = 0
    UNION ALL
    SELECT 'backup_failed', 'critical', 5, labels, tick, value
    FROM {{current_values}}
    WHERE metric = 'kube_job_status_failed' AND tags['namespace'] = 'claims-app'
      AND starts_with(tags['job_name'], 'pg-backup-') AND value > 0
    UNION ALL
    SELECT 'violations_rising', 'warning', 5, labels, tick, increase
    FROM {{ten_minute_rates}}
    WHERE metric = 'policy_results_total' AND tags['policy_result'] = 'fail' AND increase > 0
)
SELECT * FROM holding
