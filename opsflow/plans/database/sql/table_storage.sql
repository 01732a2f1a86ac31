WITH totals AS (
    SELECT instance, schema_name, table_name,
           coalesce(sum(bytes) FILTER (index_name IS NULL), 0)::BIGINT AS table_bytes,
           coalesce(sum(bytes) FILTER (index_name IS NOT NULL), 0)::BIGINT AS index_bytes,
           table_bytes + index_bytes AS total_bytes
    FROM {{latest_relations}}
    GROUP BY instance, schema_name, table_name
),
sizes AS (SELECT unnest([table_bytes, index_bytes, total_bytes]) AS bytes FROM totals),
texts AS {{size_texts}}
SELECT *,
       (SELECT text FROM texts WHERE bytes = table_bytes) AS table_size,
       (SELECT text FROM texts WHERE bytes = index_bytes) AS index_size,
       (SELECT text FROM texts WHERE bytes = total_bytes) AS total_size
FROM totals
