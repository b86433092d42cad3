SELECT topic, partition_no, offset_no, 'CDC_STAGING.' || upper(r.table_name) AS table_name,
    CASE WHEN r.table_name IS NULL THEN 'unknown_topic' WHEN text IS NULL THEN 'bad_utf8'
        WHEN NOT json_valid(text) THEN 'bad_json' WHEN doc IS NULL THEN 'not_object' ELSE 'missing_key' END AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes, broker_ts
FROM log_records r WHERE kind = 'broken'
