WITH picked AS (SELECT *, 300 AS span_s, 30 AS step_s FROM {{labelled_samples}})
SELECT * FROM {{window_rates}}
