WITH source AS (
    SELECT struct_pack(service_month := date_trunc('month', service_date)::DATE, claim_type) AS cell, count(*) AS n,
        coalesce(sum(billed_amount), 0) AS billed, coalesce(sum(paid_amount), 0) AS paid
    FROM claims GROUP BY ALL
), replica AS (
    SELECT struct_pack(service_month, claim_type) AS cell, count(*) AS n,
        coalesce(sum(billed_amount), 0) AS billed, coalesce(sum(paid_amount), 0) AS paid
    FROM live_claims GROUP BY ALL
)
SELECT unnest(coalesce(s.cell, r.cell)), coalesce(s.n, 0) AS source_claims, coalesce(s.billed, 0) AS source_billed,
    coalesce(s.paid, 0) AS source_paid, source_claims - coalesce(r.n, 0) AS claims_gap,
    source_billed - coalesce(r.billed, 0) AS billed_gap, source_paid - coalesce(r.paid, 0) AS paid_gap,
    claims_gap = 0 AND billed_gap = 0 AND paid_gap = 0 AS balanced
FROM source s FULL JOIN replica r ON s.cell IS NOT DISTINCT FROM r.cell
