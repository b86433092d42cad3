SELECT claim_id, c.member_id, c.provider_npi, service_date, claim_type, claim_status, c.plan_id, billed_amount,
    paid_amount, gender, m.state AS member_state,
    CASE WHEN service_date >= dob
        THEN (strftime(service_date, '%Y%m%d')::INTEGER - strftime(dob, '%Y%m%d')::INTEGER) // 10000
    END AS age_at_service,
    provider_name, specialty, network_flag, p.state AS provider_state
FROM live_claims c LEFT JOIN members m USING (member_id) LEFT JOIN providers p USING (provider_npi)
