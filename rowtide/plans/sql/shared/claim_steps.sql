-- Claim changes that have a source time, numbered per claim in source order.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_ts, offset_no, partition_no) AS step
FROM typed_changes WHERE table_name = 'claims' AND source_ts IS NOT NULL
