SELECT project_id, month_start, sum(cost)::DECIMAL(28, 6) AS total_cost_eur,
       min(used_on) FILTER (spend >= 160) AS reached_80_on,
       min(used_on) FILTER (spend >= 200) AS reached_100_on
FROM (SELECT project_id, cost, usage_start::DATE AS used_on,
             date_trunc('month', usage_start)::DATE AS month_start,
             sum(cost) OVER (PARTITION BY project_id, month_start ORDER BY used_on) AS spend
      FROM billing_export
      WHERE project_id IS NOT NULL)
GROUP BY ALL
