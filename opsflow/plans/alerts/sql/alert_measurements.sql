WITH holding AS (
    FROM {{workload_breaches}}
    UNION ALL FROM {{secret_store_breaches}}
    UNION ALL FROM {{data_platform_breaches}}
    UNION ALL FROM {{triage_guardrail_breaches}}
)
SELECT rule, series, min(tick) + to_minutes(hold_minutes) AS fired_at,
       list(value ORDER BY tick)[2 * hold_minutes + 1] AS fired_value,
       CASE WHEN rule = 'scheduler_stopped' THEN min(value) ELSE max(value) END AS worst_value
FROM (SELECT *, epoch_us(tick) - 30000000 * row_number() OVER (PARTITION BY rule, series ORDER BY tick) AS run
      FROM holding)
GROUP BY rule, series, run, hold_minutes
HAVING count(*) > 2 * hold_minutes
