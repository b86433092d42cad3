SELECT claim_id, member_id, provider_npi, service_date, claim_status, billed_amount, paid_amount,
    if(recorded, source_ts, ingested_at) AS deleted_at, if(recorded, 'source', 'ingest') AS time_basis,
    (deleted_at::DATE - service_date)::INTEGER AS days_after_service, coalesce(paid_amount > 0, false) AS was_paid
FROM (SELECT *, cdc_op = 'DELETE' AND source_ts IS NOT NULL AS recorded FROM conformed_claims WHERE _deleted)
