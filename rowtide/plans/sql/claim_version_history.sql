WITH states AS (
    SELECT id, step, source_ts, cdc_op = 'DELETE' AS deletes,
        struct_pack(member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
        billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id) AS business
    FROM claim_steps
), boundaries AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY step)
    QUALIFY deletes OR step = 1 OR lag(deletes) OVER w OR lag(business) OVER w IS DISTINCT FROM business
)
SELECT id AS claim_id, count(*) FILTER (NOT deletes) OVER w AS version_no, source_ts AS valid_from,
    lead(source_ts) OVER w AS valid_to, lead(deletes, 1, false) OVER w AS ended_by_delete, business.*
FROM boundaries WINDOW w AS (PARTITION BY id ORDER BY step) QUALIFY NOT deletes
