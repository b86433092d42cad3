WITH restored AS (
    SELECT * FROM (
        SELECT *, source_ts AS captured_at, false AS recovered FROM log_changes
        UNION ALL BY NAME
        SELECT *, split_part(topic, '.', 3) AS table_name, true AS recovered FROM recovered_changes)
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY captured_at DESC, offset_no DESC, partition_no DESC) = 1
), last_records AS (
    SELECT * FROM log_records
    QUALIFY msg_key IS NULL OR offset_no = max(offset_no) OVER (PARTITION BY topic, partition_no, msg_key)
), compacted AS (
    SELECT table_name, id, cdc_op AS compacted_op, offset_no AS compacted_offset_no
    FROM last_records WHERE kind = 'change'
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY source_ts DESC, offset_no DESC, partition_no DESC) = 1
)
SELECT table_name, id, cdc_op, captured_at, offset_no, recovered,
    TRY_CAST(regexp_extract(doc ->> 'updated_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}$') AS TIMESTAMP)
        AS row_updated_at,
    compacted_op, compacted_offset_no
FROM restored LEFT JOIN compacted USING (table_name, id)
