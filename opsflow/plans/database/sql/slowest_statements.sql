SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY mean_exec_time DESC NULLS LAST, place)::INT
           AS position,
       left(query, 80) AS query_snippet,
       calls,
       mean_exec_time::VARCHAR::DECIMAL(24, 2) AS mean_ms,
       total_exec_time::VARCHAR::DECIMAL(24, 2) AS total_ms,
       (100 * total_exec_time / nullif(sum(total_exec_time) OVER (PARTITION BY instance), 0))
           ::DECIMAL(30, 10)::DECIMAL(24, 2) AS pct_total_time,
       stddev_exec_time::VARCHAR::DECIMAL(24, 2) AS stddev_ms,
       row_count // nullif(calls, 0) AS avg_rows
FROM {{latest_statements}}
WHERE NOT contains(query, 'pg_stat_statements')
QUALIFY position <= 10
