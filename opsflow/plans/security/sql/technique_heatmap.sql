SELECT technique, ts::DATE AS event_date, tactic, count(*) AS findings
FROM {{detect_threats}}
JOIN (VALUES ('shell_spawned', 't1059', 'execution'),
             ('sensitive_read', 't1003', 'credential_access'),
             ('ptrace_attempt', 't1055', 'defense_evasion'),
             ('environ_scraping', 't1552', 'credential_access'),
             ('unexpected_outbound', 't1041', 'exfiltration')) tags(rule, technique, tactic) USING (rule)
GROUP BY ALL
