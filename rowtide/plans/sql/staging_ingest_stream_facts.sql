SELECT 'CDC_STAGING.' || upper(table_name) AS table_name, id, cdc_op, source_ts AS captured_at, offset_no,
    updated_at AS row_updated_at
FROM contenders WHERE place = 1
