WITH states AS (
    SELECT id, step, source_ts, CASE WHEN cdc_op <> 'DELETE' THEN
        struct_pack(member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
        billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id) END AS state
    FROM claim_steps WHERE source_ts < TIMESTAMP '2025-01-01'
), ends AS (
    SELECT id, last(state ORDER BY step) FILTER (source_ts < TIMESTAMP '2024-10-01') AS opening,
        last(state ORDER BY step) AS closing, count(*) FILTER (source_ts >= TIMESTAMP '2024-10-01') AS changes
    FROM states GROUP BY id
)
SELECT id AS claim_id,
    CASE WHEN opening IS NULL THEN 'INSERT' WHEN closing IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS net_op, changes,
    opening.claim_status AS old_status, closing.claim_status AS new_status,
    opening.paid_amount AS old_paid, closing.paid_amount AS new_paid
FROM ends WHERE opening IS DISTINCT FROM closing
