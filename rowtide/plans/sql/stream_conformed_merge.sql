WITH deciding AS (
    SELECT n.* FROM newest_changes n LEFT JOIN conformed_claims c USING (claim_id)
    WHERE table_name = 'claims' AND (c.source_ts IS NULL OR n.source_ts >= c.source_ts)
)
SELECT * EXCLUDE (ingested_at, _deleted) FROM conformed_claims ANTI JOIN deciding USING (claim_id) WHERE NOT _deleted
UNION ALL
SELECT claim_id, member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
    billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id, cdc_op, source_ts
FROM deciding WHERE cdc_op <> 'DELETE'
