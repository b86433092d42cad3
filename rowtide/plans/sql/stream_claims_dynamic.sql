SELECT claim_id, member_id, provider_npi, service_date, billed_amount, paid_amount, claim_status, claim_type,
    cdc_op, source_ts AS captured_at, cdc_op = 'DELETE' AS _deleted
FROM contenders WHERE table_name = 'claims' AND place = 1 AND claim_id = id
