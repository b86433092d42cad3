SELECT log_pos, false AS is_tombstone, 'cdc.public.' || table_name AS topic, id, op, source_ts_ms,
    if(op = 'd', 'true', 'false') AS deleted,
    list_unique(json_keys(image) || ['__op', '__source_ts_ms', '__deleted', 'pipeline']) AS field_count
FROM row_changes
UNION ALL
SELECT log_pos, true, 'cdc.public.' || table_name, id, NULL, NULL, NULL, NULL FROM row_changes WHERE op = 'd'
