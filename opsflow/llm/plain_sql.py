"""DuckDB reference queries that the tests use to verify the output of two of the jobs."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to,
       coalesce(url, 'about:blank') AS url
FROM payloads
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b
      ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""
