SELECT c.* REPLACE (
    coalesce(u.claim_status, c.claim_status) AS claim_status,
    coalesce(u.paid_amount, c.paid_amount) AS paid_amount,
    if(u.claim_id IS NULL, c.updated_at, TIMESTAMP '2025-03-01') AS updated_at)
FROM claims c LEFT JOIN (
    SELECT claim_id, last(claim_status ORDER BY request_no) FILTER (claim_status IS NOT NULL) AS claim_status,
        last(paid_amount ORDER BY request_no) FILTER (paid_amount IS NOT NULL) AS paid_amount
    FROM claim_updates GROUP BY claim_id
) u ON u.claim_id = c.claim_id
