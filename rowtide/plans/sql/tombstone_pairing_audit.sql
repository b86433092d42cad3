SELECT topic, partition_no, offset_no, CASE
        WHEN deletes AND lead(kind, 1, '') OVER w <> 'tombstone' THEN 'missing_tombstone'
        WHEN kind = 'tombstone' AND NOT lag(deletes, 1, false) OVER w THEN 'orphan_tombstone' END AS finding,
    try(decode(r.msg_key)) AS msg_key, broker_ts
FROM (SELECT *, kind = 'change' AND cdc_op = 'DELETE' AS deletes FROM log_records) r
WHERE r.msg_key IS NOT NULL AND table_name IS NOT NULL
WINDOW w AS (PARTITION BY topic, partition_no, r.msg_key ORDER BY offset_no) QUALIFY finding IS NOT NULL
