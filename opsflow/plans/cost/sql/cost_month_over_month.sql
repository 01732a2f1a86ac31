WITH months AS (
    SELECT team, product, invoice_month, sum(cost)::DECIMAL(28, 6) AS cost_eur,
           CASE WHEN regexp_full_match(invoice_month, '[0-9]{6}')
                THEN try_strptime(invoice_month, '%Y%m') END AS first_day
    FROM {{owned_charges}}
    GROUP BY team, product, invoice_month
)
SELECT m.team, m.product, m.invoice_month, m.cost_eur, p.cost_eur AS previous_cost_eur,
       100 * (m.cost_eur - p.cost_eur)::DOUBLE / nullif(abs(p.cost_eur), 0)::DOUBLE AS change_pct
FROM months m
LEFT JOIN months p ON p.team = m.team AND p.product = m.product
                  AND p.first_day + INTERVAL 1 MONTH = m.first_day
