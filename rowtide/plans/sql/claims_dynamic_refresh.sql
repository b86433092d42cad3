SELECT claim_id, member_id, provider_npi, service_date, billed_amount, paid_amount, claim_status, claim_type,
    cdc_op, captured_at, cdc_op = 'DELETE' AS _deleted
FROM newest_staged_claims
