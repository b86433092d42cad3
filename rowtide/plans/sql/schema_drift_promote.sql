SELECT c.*, s.copay_amount, s.replaces_claim_id
FROM conformed_claims c LEFT JOIN newest_staged_claims s USING (claim_id)
