WITH uses AS {{workload_efficiency}},
figures AS (
    SELECT 'cost' AS ranked_by, namespace, deployment, sum(cost) AS amount FROM {{pod_costs}} GROUP BY ALL
    UNION ALL SELECT 'cpu', namespace, deployment, cpu_cores FROM uses
    UNION ALL SELECT 'memory', namespace, deployment, memory_bytes FROM uses
)
SELECT ranked_by,
       row_number() OVER (PARTITION BY ranked_by ORDER BY amount DESC, namespace, deployment)::INT
           AS position,
       namespace, deployment, amount
FROM figures
WHERE deployment IS NOT NULL AND amount IS NOT NULL
QUALIFY position <= 3
