WITH images AS (
    SELECT log_pos, op, source_ts, map(list(column_name), list(value)) AS field,
        count(*) FILTER (is_given AND value IS NULL)::INTEGER AS unreadable_fields
    FROM row_changes JOIN wire_values USING (log_pos)
    WHERE table_name = 'claims' AND side = if(op = 'd', 'old', 'new')
    GROUP BY log_pos, op, source_ts
)
SELECT log_pos, op, source_ts, field['claim_id'] AS claim_id, field['member_id'] AS member_id,
    field['provider_npi'] AS provider_npi, field['service_date']::DATE AS service_date,
    field['discharge_date']::DATE AS discharge_date, field['diagnosis_code'] AS diagnosis_code,
    field['procedure_code'] AS procedure_code, field['billed_amount']::DECIMAL(18,2) AS billed_amount,
    field['allowed_amount']::DECIMAL(18,2) AS allowed_amount, field['paid_amount']::DECIMAL(18,2) AS paid_amount,
    field['claim_status'] AS claim_status, field['claim_type'] AS claim_type, field['plan_id'] AS plan_id,
    field['created_at']::TIMESTAMP AS created_at, field['updated_at']::TIMESTAMP AS updated_at, unreadable_fields
FROM images
