WITH deliveries AS (
    SELECT topic, kind, cdc_op,
        (row_number() OVER (ORDER BY r.broker_ts, topic, partition_no, offset_no) - 1) // 500 AS batch_no
    FROM topic_records JOIN log_records r USING (topic, partition_no, offset_no)
)
SELECT batch_no, topic, count(*) AS records, count(*) FILTER (kind = 'change') AS changes,
    count(*) FILTER (kind = 'tombstone') AS tombstones, count(*) FILTER (kind = 'broken') AS broken,
    count(*) FILTER (kind = 'change' AND cdc_op = 'DELETE') AS deletes,
    (sum(count(*)) OVER (PARTITION BY batch_no))::BIGINT AS batch_records
FROM deliveries GROUP BY batch_no, topic
