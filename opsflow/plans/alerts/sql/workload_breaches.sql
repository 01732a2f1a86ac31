WITH holding(rule, severity, hold_minutes, series, tick, value) AS (
    SELECT 'crash_loop', 'critical', 5, labels, tick, 60 * rate
    FROM {{five_minute_rates}}
    WHERE metric = 'kube_pod_container_status_restarts_total' AND tags['namespace'] = 'default' AND rate > 0
    UNION ALL
    SELECT 'high_memory', 'warning', 5, series, tick, used_share
    FROM {{container_memory_pressure}}
    WHERE used_share > 0.8
      AND series IN (SELECT labels FROM {{labelled_samples}} WHERE tags['namespace'] = 'default')
    UNION ALL
    SELECT 'backend_down', 'critical', 1, labels, tick, value
    FROM {{current_values}}
    WHERE metric = 'kube_deployment_status_replicas_available' AND tags['namespace'] = 'default'
      AND contains(tags['deployment'], 'backend') AND value = 0
)
SELECT * FROM holding
