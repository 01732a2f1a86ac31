WITH dated AS (
    SELECT *, date_trunc('week', created_at::DATE - 2)::DATE + 2 AS week_start
    FROM {{priced_decisions}}
    WHERE created_at IS NOT NULL
),
weeks AS (SELECT week_start, count(*) AS n, sum(cost)::DECIMAL(24, 6) AS cost FROM dated GROUP BY ALL)
SELECT d.week_start,
       d.decision,
       count(*) AS decision_count,
       100 * count(*) / this.n AS pct,
       avg(d.confidence)::DOUBLE AS mean_confidence,
       count(*) FILTER (d.latency_ms > 5000) AS slow_count,
       count(*) FILTER (d.tripped) AS breaker_trips,
       this.cost AS week_cost_usd,
       earlier.cost AS previous_week_cost_usd
FROM dated d
JOIN weeks this ON this.week_start = d.week_start
LEFT JOIN weeks earlier ON earlier.week_start = d.week_start - 7
GROUP BY d.week_start, d.decision, this.n, this.cost, earlier.cost
