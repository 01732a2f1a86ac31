-- Distinct samples with a value; tags maps each label name to its last value.
-- NaN is tested as text: DuckDB skips an isnan filter on the word of Parquet statistics.
WITH pieces AS (
    SELECT labels, unnest(string_split(labels, ',')) AS piece,
           generate_subscripts(string_split(labels, ','), 1) AS place
    FROM (SELECT DISTINCT labels FROM metric_samples)
),
named AS (
    SELECT labels, split_part(piece, '=', 1) AS name,
           arg_max(substr(piece, strpos(piece, '=') + 1), place) AS text
    FROM pieces
    WHERE contains(piece, '=')
    GROUP BY ALL
)
SELECT metric, labels, tags, ts, epoch_us(ts) AS us, value
FROM (SELECT DISTINCT * FROM metric_samples WHERE value::VARCHAR NOT LIKE '%nan')
LEFT JOIN (SELECT labels, map_from_entries(list((name, text))) AS tags FROM named GROUP BY labels)
    USING (labels)
