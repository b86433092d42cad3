WITH staged AS (
    SELECT claim_id, member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
        billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id,
        cdc_op, captured_at AS source_ts, TIMESTAMP '2025-03-01' AS ingested_at
    FROM newest_staged_claims
)
SELECT * FROM conformed_claims ANTI JOIN staged USING (claim_id)
UNION ALL
SELECT c.* REPLACE (s.ingested_at AS ingested_at, true AS _deleted)
FROM conformed_claims c JOIN staged s USING (claim_id) WHERE s.cdc_op = 'DELETE'
UNION ALL
SELECT s.*, c._deleted FROM staged s JOIN conformed_claims c USING (claim_id) WHERE s.cdc_op IS DISTINCT FROM 'DELETE'
UNION ALL
SELECT *, false FROM staged ANTI JOIN conformed_claims USING (claim_id) WHERE cdc_op <> 'DELETE'
