SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY total_exec_time DESC NULLS LAST, place)::INT
           AS position,
       left(query, 100) AS query_snippet,
       calls,
       (total_exec_time::VARCHAR::DECIMAL(32, 12) * 0.001)::DECIMAL(24, 2) AS total_seconds,
       mean_exec_time::VARCHAR::DECIMAL(24, 2) AS mean_ms,
       min_exec_time::VARCHAR::DECIMAL(24, 2) AS min_ms,
       max_exec_time::VARCHAR::DECIMAL(24, 2) AS max_ms
FROM {{latest_statements}}
QUALIFY position <= 10
