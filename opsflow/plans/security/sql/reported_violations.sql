SELECT uid, position, namespace, entry.policy, entry.rule, entry.resources[1].name AS resource, entry.message
FROM (SELECT uid, namespace, unnest(results) AS entry, generate_subscripts(results, 1)::INT AS position
      FROM cluster_objects
      WHERE kind = 'PolicyReport' AND deleted_at IS NULL)
WHERE entry.result = 'fail'
