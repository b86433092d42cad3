WITH first_sends AS (
    SELECT * FROM log_changes WHERE source_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, id, cdc_op, source_ts ORDER BY offset_no, partition_no) = 1
), paired AS (
    SELECT *, lag(cdc_op) OVER w AS previous_op, lag(source_ts) OVER w AS previous_ts
    FROM first_sends WINDOW w AS (PARTITION BY topic, id ORDER BY source_ts, offset_no, partition_no)
)
SELECT topic, partition_no, offset_no, id, CASE
        WHEN cdc_op = 'INSERT' AND previous_op <> 'DELETE' THEN 'insert_on_live'
        WHEN cdc_op IN ('UPDATE', 'SNAPSHOT') AND previous_op = 'DELETE' THEN 'change_after_delete'
        WHEN cdc_op = 'DELETE' AND previous_op = 'DELETE' THEN 'double_delete' END AS anomaly,
    source_ts, previous_op, previous_ts
FROM paired WHERE anomaly IS NOT NULL
