-- Needs a table "holding": rule, severity, hold_minutes, series and tick.
SELECT rule,
       series,
       min(tick) AS pending_at,
       max(tick) AS last_at,
       CASE WHEN pending_at + to_minutes(hold_minutes) <= last_at
            THEN pending_at + to_minutes(hold_minutes) END AS fired_at,
       severity
FROM (SELECT *,
             epoch_us(tick) - 30000000 * row_number() OVER (PARTITION BY rule, series ORDER BY tick) AS run
      FROM holding)
GROUP BY rule, series, run, hold_minutes, severity
