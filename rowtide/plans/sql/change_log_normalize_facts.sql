SELECT topic, partition_no, offset_no, 'CDC_STAGING.' || upper(table_name) AS table_name, id, cdc_op,
    source_ts AS captured_at, list_unique(json_keys(doc) || ['__op', '__consumed_at']) AS field_count
FROM log_changes
