WITH stripped AS (
    SELECT DISTINCT claim_id, turn,
           regexp_replace(reply, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM triage_turns
    WHERE stop_reason = 'end_turn'
),
unfenced AS (
    SELECT claim_id, turn,
           CASE WHEN starts_with(text, '```')
                THEN regexp_replace(regexp_replace(string_split(text, '```')[2], '^json', ''),
                                    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                ELSE text END AS inside,
           CASE WHEN starts_with(inside, '{') OR NOT regexp_matches(inside, '\{[^{}]*\}') THEN inside
                ELSE regexp_extract(inside, '\{[^{}]*\}') END AS candidate,
           CASE WHEN json_valid(candidate) THEN candidate END AS doc
    FROM stripped
),
fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> '$.confidence', '[+-]?[0-9]+(\.[0-9]+)?')
                THEN (doc ->> '$.confidence')::DOUBLE END AS number,
           coalesce((doc ->> '$.decision') IN ('approve', 'review', 'reject')
                    AND number BETWEEN 0 AND 1
                    AND json_type(doc, '$.reason') = 'VARCHAR', false) AS usable
    FROM unfenced
)
SELECT claim_id,
       turn,
       CASE WHEN usable THEN doc ->> '$.decision' END AS decision,
       CASE WHEN usable THEN number END AS confidence,
       CASE WHEN usable THEN doc ->> '$.reason' END AS reason,
       CASE WHEN doc IS NULL THEN 'bad_json' WHEN NOT usable THEN 'invalid' END AS error
FROM fields
