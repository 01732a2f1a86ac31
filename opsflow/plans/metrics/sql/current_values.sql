-- Every series' latest sample of the last five minutes, every 30 seconds.
SELECT metric, labels, tags, make_timestamptz(t) AS tick,
       arg_max(value, us) AS value, max(ts) AS sampled_at
FROM (SELECT *,
             unnest(range((us + 29999999) // 30000000 * 30000000, us + 300000000, 30000000)) AS t
      FROM {{labelled_samples}})
GROUP BY metric, labels, tags, t
