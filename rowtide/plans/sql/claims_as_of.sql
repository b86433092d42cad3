SELECT claim_id, member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
    billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id,
    source_ts, coalesce(broker_ts >= TIMESTAMP '2024-11-01', false) AS arrived_later
FROM contenders WHERE table_name = 'claims' AND source_ts < TIMESTAMP '2024-11-01'
QUALIFY place = min(place) OVER (PARTITION BY id) AND cdc_op <> 'DELETE' AND claim_id = id
