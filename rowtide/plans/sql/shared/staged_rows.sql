SELECT s.table_name, s.id, s.data, s.cdc_op, s.captured_at, s.updated_at AS staged_at, p.*
FROM all_staging s LEFT JOIN plain_rows p ON p.doc = s.data
