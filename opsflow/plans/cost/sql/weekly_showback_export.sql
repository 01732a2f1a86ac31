SELECT date_trunc('week', usage_start)::DATE AS week_start, team, sum(cost)::DECIMAL(28, 6) AS cost_eur
FROM {{owned_charges}}
GROUP BY ALL
