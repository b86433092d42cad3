WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS copies,
        coalesce(offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1, 0) AS gap
    FROM topic_records GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS records, deliveries - records AS redelivered,
    min(offset_no) AS first_offset, max(offset_no) + 1 AS resume_offset, count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM offsets GROUP BY topic, partition_no
