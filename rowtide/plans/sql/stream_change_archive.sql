SELECT topic, partition_no, broker_ts::DATE AS broker_date, count(*) AS records,
    count(*) - count(msg_value) AS null_values, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM (SELECT DISTINCT * FROM topic_records) GROUP BY ALL
