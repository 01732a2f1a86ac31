WITH counted AS (
    SELECT *, lead(created_at) OVER (PARTITION BY claim_id ORDER BY created_at, triage_id) AS replaced_at
    FROM {{priced_decisions}}
    WHERE claim_id IS NOT NULL AND created_at IS NOT NULL
),
ticks AS (
    SELECT make_timestamptz(unnest(generate_series(
               (epoch_us(min(created_at)) + 3599999999) // 3600000000 * 3600000000,
               epoch_us(max(created_at)) + 3599999999, 3600000000))) AS tick
    FROM counted
),
standing AS (
    SELECT tick, decision, count(*) AS claims, sum(cost) AS cost
    FROM ticks JOIN counted ON created_at <= tick AND tick < coalesce(replaced_at, 'infinity')
    GROUP BY ALL
)
SELECT tick, decision, coalesce(claims, 0) AS claims, coalesce(cost, 0) AS cost_usd
FROM (SELECT * FROM ticks, (SELECT DISTINCT decision FROM counted))
LEFT JOIN standing USING (tick, decision)
