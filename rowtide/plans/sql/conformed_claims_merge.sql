WITH merged AS (
    SELECT claim_id, member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
        billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id,
        cdc_op, captured_at AS source_ts, false AS _deleted
    FROM newest_staged_claims
    WHERE cdc_op <> 'DELETE' OR (cdc_op IS NULL AND claim_id IN (SELECT claim_id FROM conformed_claims))
    UNION ALL
    SELECT c.* EXCLUDE (ingested_at) REPLACE (s.cdc_op AS cdc_op, s.captured_at AS source_ts, true AS _deleted)
    FROM conformed_claims c JOIN newest_staged_claims s USING (claim_id) WHERE s.cdc_op = 'DELETE'
), changed AS (
    SELECT * FROM merged EXCEPT SELECT * EXCLUDE (ingested_at) FROM conformed_claims
)
SELECT * FROM conformed_claims ANTI JOIN changed USING (claim_id)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-03-01' AS ingested_at FROM changed
