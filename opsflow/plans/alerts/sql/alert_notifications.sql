-- The summary's wording is left out.
SELECT rule, series, fired_at, last_at + INTERVAL 30 SECOND AS resolved_at, severity,
       CASE severity WHEN 'critical' THEN 'pagerduty-oncall' ELSE 'slack-warnings' END AS receiver
FROM (SELECT * FROM {{workload_alerts}}
      UNION ALL SELECT * FROM {{secret_store_alerts}}
      UNION ALL SELECT * FROM {{data_platform_alerts}}
      UNION ALL SELECT * FROM {{triage_guardrail_alerts}})
WHERE fired_at IS NOT NULL
