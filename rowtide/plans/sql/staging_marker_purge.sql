WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id) AS staged_rows, EXISTS (
        SELECT 1 FROM log_changes c
        WHERE c.table_name = s.table_name AND c.id = s.id AND c.cdc_op <> 'DELETE'
            AND (c.source_ts IS NULL OR c.source_ts < s.captured_at)) AS beats_a_change
    FROM all_staging s
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY captured_at DESC, updated_at DESC, data DESC, cdc_op DESC) = 1
)
SELECT 'CDC_STAGING.' || upper(table_name) AS table_name, id, cdc_op, captured_at, CASE
    WHEN cdc_op IS DISTINCT FROM 'DELETE' THEN 'no_marker'
    WHEN captured_at IS NULL THEN 'undated'
    WHEN captured_at >= TIMESTAMP '2024-07-31' THEN 'recent'
    WHEN beats_a_change THEN 'needed'
    ELSE 'purged' END AS outcome,
    if(outcome = 'purged', 0, staged_rows) AS rows_left
FROM newest
