WITH newest AS (
    SELECT * FROM (
        SELECT * FROM claims UNION ALL BY NAME SELECT * FROM wire_claims WHERE source_ts >= TIMESTAMP '2025-02-10')
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY source_ts DESC, log_pos DESC) = 1
)
SELECT service_date, claim_type, claim_status, count(*) AS total_claims,
    sum(billed_amount)::DECIMAL(38,2) AS total_billed, sum(paid_amount)::DECIMAL(38,2) AS total_paid,
    avg(paid_amount)::DOUBLE AS avg_paid, count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    100 * denied_count / total_claims AS denial_rate_pct
FROM newest WHERE op IS DISTINCT FROM 'd'
GROUP BY service_date, claim_type, claim_status
