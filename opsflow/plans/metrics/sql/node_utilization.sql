WITH cpu AS (
    SELECT coalesce(tags['node'], '') AS node, tick, 100 - 100 * avg(rate) AS cpu_pct
    FROM {{five_minute_rates}}
    WHERE metric = 'node_cpu_seconds_total' AND tags['mode'] = 'idle'
    GROUP BY ALL
),
memory_use AS (
    SELECT coalesce(a.tags['node'], '') AS node, tick, avg(100 * (1 - a.value / t.value)) AS memory_pct
    FROM {{current_values}} a JOIN {{current_values}} t USING (labels, tick)
    WHERE a.metric = 'node_memory_MemAvailable_bytes'
      AND t.metric = 'node_memory_MemTotal_bytes' AND t.value <> 0
    GROUP BY ALL
)
SELECT node, tick, cpu_pct, memory_pct FROM cpu FULL JOIN memory_use USING (node, tick)
