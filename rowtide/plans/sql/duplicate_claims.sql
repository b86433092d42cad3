SELECT claim_id, first(claim_id) OVER w AS original_claim_id, count(*) OVER w AS group_size,
    (created_at::DATE - first(created_at::DATE) OVER w)::INTEGER AS days_apart,
    billed_amount IS NOT DISTINCT FROM first(billed_amount) OVER w AS same_billed, paid_amount,
    coalesce(paid_amount > 0 AND first(paid_amount) OVER w > 0, false) AS paid_twice
FROM claims WHERE provider_npi IS NOT NULL AND service_date IS NOT NULL AND procedure_code IS NOT NULL
WINDOW w AS (
    PARTITION BY member_id, provider_npi, service_date, procedure_code ORDER BY created_at NULLS LAST, claim_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY claim_id <> original_claim_id
