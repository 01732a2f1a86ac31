WITH idle AS (
    SELECT instance, place, s.*,
           round((epoch_us(captured_at) - epoch_us(s.state_change)) / 1000000)::BIGINT AS idle_seconds
    FROM (SELECT instance, captured_at, unnest(sessions) AS s, generate_subscripts(sessions, 1) AS place
          FROM {{latest_snapshots}})
    WHERE s.datname = 'claims' AND s.state = 'idle in transaction'
)
SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY idle_seconds DESC NULLS LAST, place)::INT
           AS position,
       pid, usename, application_name, client_addr, idle_seconds, left(query, 80) AS last_query
FROM idle
