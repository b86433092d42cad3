SELECT topic, partition_no, offset_no, broker_ts, copies, table_name, id, cdc_op, source_ts, doc
FROM log_records WHERE kind = 'change'
