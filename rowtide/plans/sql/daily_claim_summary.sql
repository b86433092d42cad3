SELECT service_date, claim_type, claim_status, count(*) AS total_claims,
    sum(billed_amount)::DECIMAL(38,2) AS total_billed, sum(paid_amount)::DECIMAL(38,2) AS total_paid,
    avg(paid_amount)::DOUBLE AS avg_paid, count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    100 * denied_count / total_claims AS denial_rate_pct
FROM newest_staged_claims WHERE cdc_op <> 'DELETE'
GROUP BY service_date, claim_type, claim_status
