WITH stored AS (
    SELECT table_name, id, cdc_op, captured_at AS source_ts, updated_at, false AS removes FROM staged_rows
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY captured_at DESC, staged_at DESC, data DESC, cdc_op DESC) = 1
), events AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY offset_no NULLS FIRST, partition_no) AS step
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT *, cdc_op = 'DELETE' AS removes FROM typed_changes)
), last_life AS (
    SELECT * FROM events QUALIFY step > max(if(removes, step, 0)) OVER (PARTITION BY table_name, id)
)
SELECT 'CDC_STAGING.' || upper(table_name) AS table_name, id, last(cdc_op ORDER BY step) AS cdc_op,
    first(source_ts ORDER BY step) AS captured_at, last(offset_no ORDER BY step) AS offset_no,
    last(updated_at ORDER BY step) AS row_updated_at
FROM last_life GROUP BY 1, 2
