WITH sizes AS (SELECT * FROM {{latest_relations}} WHERE index_name IS NOT NULL)
SELECT instance,
       row_number() OVER (PARTITION BY instance ORDER BY idx_scan NULLS LAST, place)::INT AS position,
       schema_name, table_name, index_name, text AS index_size, idx_scan, idx_tup_read, idx_tup_fetch,
       idx_scan IS NOT DISTINCT FROM 0 AS unused
FROM sizes LEFT JOIN {{size_texts}} USING (bytes)
