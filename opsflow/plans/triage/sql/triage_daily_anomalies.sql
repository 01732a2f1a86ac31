WITH days AS (
    SELECT created_at::DATE AS run_date,
           count(*) AS decision_count,
           count(*) FILTER (decision = 'reject') / count(*) AS reject_share,
           count(*) FILTER (decision = 'review') / count(*) AS review_share,
           count(*) FILTER (latency_ms > 5000) AS slow_count,
           count(*) FILTER (tripped) AS breaker_trips,
           quantile_cont(latency_ms::DOUBLE, 0.95) AS p95_latency_ms,
           sum(cost)::DECIMAL(24, 6) AS cost_usd
    FROM {{priced_decisions}}
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       list_filter(
           [CASE WHEN reject_share > 0.30 THEN 'reject_rate' END,
            CASE WHEN review_share > 0.25 THEN 'review_rate' END,
            CASE WHEN p95_latency_ms > 5000 THEN 'latency' END,
            CASE WHEN breaker_trips > 0 THEN 'breaker' END,
            CASE WHEN cost_usd > 50 THEN 'cost' END],
           lambda name: name IS NOT NULL) AS anomalies
FROM days
