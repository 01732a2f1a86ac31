SELECT decision,
       count(*) AS claims,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(cost), 0)::DECIMAL(24, 6) AS cost_usd,
       count(*) FILTER (tripped) AS breaker_trips,
       avg(coalesce(latency_ms, 0)) AS mean_latency_ms,
       CASE WHEN cost_usd >= 50 THEN 'red' WHEN cost_usd >= 25 THEN 'yellow' ELSE 'green' END
           AS cost_band,
       CASE WHEN mean_latency_ms >= 5000 THEN 'red'
            WHEN mean_latency_ms >= 3000 THEN 'yellow'
            WHEN mean_latency_ms IS NOT NULL THEN 'green' END AS latency_band
FROM {{last_decisions}}
GROUP BY ROLLUP (decision)
