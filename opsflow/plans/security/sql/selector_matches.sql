-- Needs a table "selectors" with a column selector. Pairs each with the label sets that it matches.
SELECT selector, label_set
FROM (SELECT DISTINCT selector,
             coalesce([e FOR e, i IN selector
                         IF e.key IS NOT NULL
                        AND NOT list_contains([x.key FOR x IN selector[i + 1:]], e.key)], []) AS required
      FROM selectors)
JOIN (SELECT label_set FROM {{live_objects}} WHERE kind = 'Pod' UNION SELECT [])
  ON list_has_all(label_set, required)
