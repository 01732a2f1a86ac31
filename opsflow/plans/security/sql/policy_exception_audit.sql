SELECT uid, namespace, name,
       [key FOR key IN ['ticket', 'approved-by', 'review-date'] IF coalesce(notes[key], '') = ''] AS missing,
       CASE WHEN regexp_full_match(notes['review-date'], '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(notes['review-date'] AS DATE) END AS review_date,
       coalesce(review_date < DATE '2026-07-15', false) AS overdue,
       len(missing) = 0 AND review_date IS NOT NULL AND NOT overdue AS compliant
FROM {{live_objects}}
WHERE kind = 'PolicyException'
