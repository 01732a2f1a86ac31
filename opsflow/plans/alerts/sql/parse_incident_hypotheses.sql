WITH texts AS (
    SELECT message_id,
           regexp_replace(coalesce(body, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
           CASE WHEN starts_with(stripped, '```')
                THEN regexp_replace(regexp_replace(string_split(stripped, '```')[2], '^json', ''),
                                    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                ELSE stripped END AS inside
    FROM (SELECT DISTINCT * FROM inbound_messages WHERE channel = 'oncall.reply')
),
parsed AS (
    SELECT message_id,
           CASE WHEN starts_with(inside, '{') OR NOT regexp_matches(inside, '(?s)\{.*\}') THEN inside
                ELSE regexp_extract(inside, '(?s)\{.*\}') END AS text,
           CASE WHEN NOT json_valid(text) THEN NULL WHEN json_type(text) = 'OBJECT' THEN text END AS doc
    FROM texts
)
SELECT message_id,
       true AS structured,
       if(json_type(doc, '$.summary') = 'VARCHAR', doc ->> '$.summary', '') AS summary,
       if(json_type(doc, '$.likely_cause') = 'VARCHAR', doc ->> '$.likely_cause', '') AS likely_cause,
       if(json_type(doc, '$.severity') = 'VARCHAR', doc ->> '$.severity', 'medium') AS severity,
       [item ->> '$' FOR item IN json_extract(doc, '$.evidence[*]') IF json_type(item) = 'VARCHAR']
           AS evidence,
       [item ->> '$' FOR item IN json_extract(doc, '$.recommended_actions[*]')
                     IF json_type(item) = 'VARCHAR'] AS recommended_actions
FROM parsed
WHERE doc IS NOT NULL
UNION ALL
SELECT message_id, false, if(text = '', 'No structured response', left(text, 200)),
       'See summary — model returned unstructured output', 'medium', [],
       ['Review raw model output', 'Investigate manually']
FROM parsed
WHERE doc IS NULL
