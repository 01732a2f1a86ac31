WITH holding AS {{secret_store_breaches}}
SELECT * FROM {{alert_episodes}}
