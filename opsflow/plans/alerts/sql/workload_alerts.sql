WITH holding AS {{workload_breaches}}
SELECT * FROM {{alert_episodes}}
