WITH holding AS {{data_platform_breaches}}
SELECT * FROM {{alert_episodes}}
