SELECT id, member_id, description, amount
FROM raw_claims
WHERE regexp_matches(lower(description), '(^|[^\pL\pN])physiotherap(y|ies)($|[^\pL\pN])')
  AND regexp_matches(lower(description), '(^|[^\pL\pN])specialists?($|[^\pL\pN])')
