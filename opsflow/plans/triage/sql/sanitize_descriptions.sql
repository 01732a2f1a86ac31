WITH cut AS (
    SELECT claim_id,
           left(coalesce(description, ''), 500) AS text,
           coalesce(length(description) > 500, false) AS truncated,
           '(?i)(?:ignore|forget|disregard)[^\n]{0,30}(?:instruction|prompt|above)' AS orders
    FROM triage_claims
)
SELECT claim_id,
       regexp_replace(
           regexp_replace(text, orders, '', 'g'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
       ) AS description,
       truncated,
       len(regexp_extract_all(text, orders))::INT AS spans_removed
FROM cut
