WITH holding AS {{triage_guardrail_breaches}}
SELECT * FROM {{alert_episodes}}
