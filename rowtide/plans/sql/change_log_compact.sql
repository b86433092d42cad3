SELECT topic, partition_no, offset_no, broker_ts, octet_length(msg_value)::INTEGER AS value_bytes,
    count(*) OVER w - 1 AS superseded
FROM log_records
WINDOW w AS (PARTITION BY topic, partition_no, msg_key, if(msg_key IS NULL, offset_no, NULL))
QUALIFY offset_no = max(offset_no) OVER w AND kind <> 'tombstone'
