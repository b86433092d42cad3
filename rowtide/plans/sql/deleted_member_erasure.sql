WITH erased AS (
    SELECT id AS subject, true AS is_erased FROM contenders
    WHERE table_name = 'members' AND place = 1 AND cdc_op = 'DELETE' AND source_ts < TIMESTAMP '2025-01-01'
), records AS (
    SELECT partition_no, offset_no, kind, if(kind = 'change', doc, NULL) AS doc,
        coalesce(id, try(decode(msg_key) ->> 'member_id')) AS subject
    FROM log_records WHERE table_name = 'members'
)
SELECT partition_no, offset_no, subject AS member_id,
    CASE if(is_erased, kind, NULL) WHEN 'change' THEN 'stripped' WHEN 'broken' THEN 'blanked' ELSE 'kept' END AS action,
    if(is_erased, NULL, last_name) AS last_name, if(is_erased, NULL, dob) AS dob,
    len(list_filter(json_keys(doc), lambda name:
        is_erased IS NULL OR name IN ('member_id', '__op', '__source_ts_ms', '__deleted', 'pipeline')
    ))::INTEGER AS field_count
FROM records LEFT JOIN erased USING (subject) LEFT JOIN plain_rows USING (doc)
