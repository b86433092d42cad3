SELECT (3 - grouping(service_month) - grouping(claim_type) - grouping(plan_id))::INTEGER AS depth,
    service_month, claim_type, plan_id, count(*) AS total_claims, sum(billed_amount) AS total_billed,
    sum(paid_amount) AS total_paid, avg(paid_amount)::DOUBLE AS avg_paid,
    count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    ((100000 * denied_count // total_claims + 5) // 10) / 100 AS denial_rate_pct
FROM live_claims GROUP BY ROLLUP (service_month, claim_type, plan_id) HAVING count(*) > 0
