-- Staging rows and changes side by side. For one id, the lowest place wins.
SELECT *, row_number() OVER (
    PARTITION BY table_name, id
    ORDER BY source_ts DESC, offset_no DESC, partition_no DESC, staged_at DESC, data DESC, cdc_op DESC) AS place
FROM (SELECT * FROM typed_changes UNION ALL BY NAME SELECT *, captured_at AS source_ts FROM staged_rows)
