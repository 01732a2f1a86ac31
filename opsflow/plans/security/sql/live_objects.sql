-- Live objects, with the last entry of each label and annotation key in label_set and notes.
SELECT *,
       coalesce([e FOR e, i IN labels
                   IF e.key IS NOT NULL AND NOT list_contains([x.key FOR x IN labels[i + 1:]], e.key)], [])
           AS label_set,
       map_from_entries(label_set) AS tags,
       map_from_entries(
           [e FOR e, i IN annotations
              IF e.key IS NOT NULL AND NOT list_contains([x.key FOR x IN annotations[i + 1:]], e.key)])
           AS notes
FROM cluster_objects
WHERE deleted_at IS NULL
