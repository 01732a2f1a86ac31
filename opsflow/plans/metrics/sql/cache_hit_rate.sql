SELECT labels AS series,
       coalesce(arg_max(value, ts) FILTER (metric = 'cache_hits_total'), 0) AS hits,
       coalesce(arg_max(value, ts) FILTER (metric = 'cache_misses_total'), 0) AS misses,
       round_even(1000 * hits / nullif(hits + misses, 0), 0) / 10 AS hit_pct,
       coalesce(hit_pct < 80, false) AS unhealthy
FROM metric_samples
WHERE metric IN ('cache_hits_total', 'cache_misses_total') AND value::VARCHAR NOT LIKE '%nan'
GROUP BY labels
