SELECT dimension, coalesce(nullif(text, ''), 'unallocated') AS name,
       count(*) AS pods, sum(cost) AS cost_eur
FROM (SELECT cost,
             unnest(['namespace', 'deployment', 'team', 'env', 'product']) AS dimension,
             unnest([namespace, deployment, team, env, product]) AS text
      FROM {{pod_costs}})
GROUP BY ALL
