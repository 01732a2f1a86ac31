SELECT entry.value AS namespace, sum(cost)::DECIMAL(28, 6) AS total_cost_eur
FROM (SELECT cost, unnest(labels) AS entry FROM billing_export WHERE partition_date >= DATE '2026-06-15')
WHERE entry.key = 'k8s-namespace'
GROUP BY ALL
ORDER BY total_cost_eur DESC
