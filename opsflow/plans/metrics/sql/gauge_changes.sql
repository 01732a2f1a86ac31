SELECT metric, labels AS series, tick, changes
FROM {{ten_minute_rates}}
WHERE metric = 'dag_run_duration_failed'
