WITH latest AS (
    SELECT model, decision, amount_eur, status,
           decision = 'approve' AND status = 'rejected' AS lenient,
           decision = 'reject' AND status = 'approved' AS harsh
    FROM decisions LEFT JOIN triage_claims USING (claim_id)
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, claim_id ORDER BY created_at DESC NULLS LAST, triage_id DESC) = 1
)
SELECT model, count(*) AS claims,
       count(*) FILTER (decision = 'approve') / claims AS approve_share,
       count(*) FILTER (decision = 'review') / claims AS review_share,
       count(*) FILTER (decision = 'reject') / claims AS reject_share,
       count(*) FILTER (decision IN ('approve', 'reject') AND status IN ('approved', 'rejected')) AS judged,
       count(*) FILTER (lenient) AS wrong_approvals,
       count(*) FILTER (harsh) AS wrong_rejections,
       coalesce(sum(amount_eur) FILTER (lenient), 0) AS wrongly_approved_eur,
       coalesce(sum(amount_eur) FILTER (harsh), 0) AS wrongly_rejected_eur,
       1 - (wrong_approvals + wrong_rejections) / nullif(judged, 0) AS agreement
FROM latest
GROUP BY model
