WITH deciding AS (
    SELECT n.* FROM newest_changes n LEFT JOIN conformed_claims c USING (claim_id)
    WHERE table_name = 'claims' AND (c.source_ts IS NULL OR n.source_ts >= c.source_ts)
), states AS (
    SELECT *, -1 AS sign FROM live_claims
    UNION ALL BY NAME SELECT *, 1 AS sign FROM live_claims ANTI JOIN deciding USING (claim_id)
    UNION ALL BY NAME SELECT *, 1 AS sign FROM deciding WHERE cdc_op <> 'DELETE'
)
SELECT service_date, claim_type, claim_status, sum(sign)::BIGINT AS delta_claims,
    coalesce(sum(if(sign > 0, billed_amount, -billed_amount)), 0) AS delta_billed,
    coalesce(sum(if(sign > 0, paid_amount, -paid_amount)), 0) AS delta_paid,
    count(*) FILTER (sign > 0) AS total_claims,
    coalesce(sum(billed_amount) FILTER (sign > 0), 0) AS total_billed,
    coalesce(sum(paid_amount) FILTER (sign > 0), 0) AS total_paid
FROM states GROUP BY service_date, claim_type, claim_status
HAVING delta_claims <> 0 OR delta_billed <> 0 OR delta_paid <> 0
