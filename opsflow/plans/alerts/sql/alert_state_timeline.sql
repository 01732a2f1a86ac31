SELECT rule, series, tick, value,
       min(tick) OVER (PARTITION BY rule, series, run) AS active_since,
       CASE WHEN tick >= active_since + to_minutes(hold_minutes) THEN 'firing' ELSE 'pending' END AS state
FROM (SELECT *,
             epoch_us(tick) - 30000000 * row_number() OVER (PARTITION BY rule, series ORDER BY tick) AS run
      FROM {{infrastructure_gauge_breaches}}
      WHERE tick <= TIMESTAMPTZ '2026-07-15 00:00:00+00')
