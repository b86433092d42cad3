SELECT topic, partition_no, offset_no, id, cdc_op, source_ts,
    epoch_ms(max(source_ts) OVER w) - epoch_ms(source_ts) AS behind_ms, lead(offset_no) OVER w IS NULL AS arrived_last
FROM log_changes WINDOW w AS (PARTITION BY topic, id ORDER BY offset_no, partition_no) QUALIFY behind_ms > 0
