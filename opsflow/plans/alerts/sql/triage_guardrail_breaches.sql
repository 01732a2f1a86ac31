WITH timed AS (SELECT *, epoch_us(created_at) AS us FROM {{priced_decisions}} WHERE created_at IS NOT NULL),
timeline AS (
    SELECT us, cost, tripped, decision, false AS is_tick FROM timed
    UNION ALL BY NAME
    SELECT unnest(generate_series(min(us) // 30000000 * 30000000, max(us) + 86400000000, 30000000)) AS us,
           true AS is_tick
    FROM timed
),
figures AS (
    SELECT make_timestamptz(us) AS tick,
           sum(cost) OVER one_day AS spent,
           count(*) FILTER (tripped) OVER one_day AS trips,
           count(*) FILTER (decision = 'reject') OVER one_hour AS rejected,
           count(decision) OVER one_hour AS decided
    FROM timeline
    WINDOW one_day AS (ORDER BY us RANGE 86399999999 PRECEDING),
           one_hour AS (ORDER BY us RANGE 3599999999 PRECEDING)
    QUALIFY is_tick
),
holding(rule, severity, hold_minutes, series, tick, value) AS (
    SELECT 'scoring_cost', 'warning', 5, '', tick, spent::DOUBLE FROM figures WHERE spent > 50
    UNION ALL
    SELECT 'rejection_drift', 'warning', 10, '', tick, rejected / decided FROM figures WHERE 10 * rejected > 3 * decided
    UNION ALL
    SELECT 'breaker_tripped', 'critical', 1, '', tick, trips FROM figures WHERE trips > 0
)
SELECT * FROM holding
