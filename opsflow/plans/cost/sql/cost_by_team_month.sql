SELECT entry.value AS team, invoice_month, sum(cost)::DECIMAL(28, 6) AS total_cost_eur
FROM (SELECT *, unnest(labels) AS entry FROM billing_export WHERE partition_date >= DATE '2026-06-15')
WHERE entry.key = 'team'
GROUP BY ALL
ORDER BY invoice_month DESC, total_cost_eur DESC
