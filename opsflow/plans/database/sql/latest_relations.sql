SELECT instance, place, entry.*
FROM (SELECT instance, unnest(relations) AS entry, generate_subscripts(relations, 1) AS place
      FROM {{latest_snapshots}})
WHERE entry IS NOT NULL
