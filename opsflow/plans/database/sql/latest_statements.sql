SELECT instance, place, entry.*
FROM (SELECT instance, unnest(statements) AS entry, generate_subscripts(statements, 1) AS place
      FROM {{latest_snapshots}})
WHERE entry IS NOT NULL
