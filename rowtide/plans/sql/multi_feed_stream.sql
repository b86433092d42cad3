WITH keyed AS (
    SELECT topic, cdc_op, source_ts, offset_no, partition_no, doc,
        doc -> if(topic = 'cdc.public.plans', 'plan_id', 'claim_id') AS key_value,
        doc ->> if(topic = 'cdc.public.plans', 'deductible', 'billed_amount') AS amount_text
    FROM log_records WHERE topic IN ('cdc.archive.claims', 'cdc.public.plans')
), logged AS (
    SELECT *, key_value ->> '$' AS id FROM keyed WHERE json_type(key_value) NOT IN ('ARRAY', 'OBJECT', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY source_ts DESC, offset_no DESC, partition_no DESC) = 1
), captured AS (
    SELECT *, if(op = 'd', 'old', 'new') AS side FROM row_changes WHERE table_name IN ('claims', 'providers')
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY source_ts DESC, log_pos DESC) = 1
)
SELECT topic, id, cdc_op, source_ts AS captured_at,
    TRY_CAST(regexp_extract(amount_text, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(18,2)) AS amount,
    TRY_CAST(regexp_extract(doc ->> 'updated_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}$') AS TIMESTAMP)
        AS row_updated_at
FROM logged
UNION ALL
SELECT 'east.public.' || table_name, id,
    CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' ELSE 'SNAPSHOT' END, source_ts,
    (any_value(value) FILTER (column_name = 'billed_amount'))::DECIMAL(18,2),
    (any_value(value) FILTER (column_name = 'updated_at'))::TIMESTAMP
FROM captured JOIN wire_values USING (log_pos, side)
GROUP BY table_name, id, op, source_ts
