WITH last_arrivals AS (
    SELECT cdc_op, service_date, claim_type, claim_status, whole_billed AS billed_amount, whole_paid AS paid_amount
    FROM typed_changes WHERE table_name = 'claims'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT service_date, claim_type, claim_status, count(*) AS total_claims,
    sum(billed_amount)::DECIMAL(38,0) AS total_billed, sum(paid_amount)::DECIMAL(38,0) AS total_paid,
    avg(paid_amount)::DOUBLE AS avg_paid, count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    100 * denied_count / total_claims AS denial_rate_pct
FROM last_arrivals WHERE cdc_op <> 'DELETE'
GROUP BY service_date, claim_type, claim_status
