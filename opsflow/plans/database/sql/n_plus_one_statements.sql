SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY calls DESC, place)::INT AS position,
       left(query, 100) AS query_snippet,
       calls,
       row_count // calls AS avg_rows_per_call,
       mean_exec_time::VARCHAR::DECIMAL(24, 2) AS mean_ms
FROM {{latest_statements}}
WHERE calls > 1000 AND row_count < 2 * calls
QUALIFY position <= 10
