WITH RECURSIVE descent AS (
    SELECT claim_id, claim_id AS root_claim_id, 0 AS depth FROM newest_staged_claims c
    WHERE NOT EXISTS (FROM newest_staged_claims p WHERE p.claim_id = c.replaces_claim_id)
    UNION ALL
    SELECT c.claim_id, root_claim_id, depth + 1
    FROM descent d JOIN newest_staged_claims c ON c.replaces_claim_id = d.claim_id
)
SELECT claim_id, root_claim_id, depth, nullif(count(depth) OVER (PARTITION BY root_claim_id), 0) AS family_size,
    depth IS NULL AS in_loop
FROM newest_staged_claims LEFT JOIN descent USING (claim_id)
