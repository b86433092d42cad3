-- The broken records that one repair turns into a change.
WITH repairs AS (
    SELECT *, try(decode(msg_key) ->> key_field) AS message_id,
        CASE WHEN try(json_type(text)) = 'VARCHAR' THEN 'unquote'
            WHEN list_has_all(json_keys(doc), ['schema', 'payload']) THEN 'unwrap'
            WHEN NOT list_contains(json_keys(doc), 'payload') AND message_id IS NOT NULL THEN 'key_from_message'
        END AS repair
    FROM log_records WHERE kind = 'broken' AND table_name IS NOT NULL
), repaired AS (
    SELECT topic, partition_no, offset_no, repair, key_field, TRY_CAST(CASE repair
        WHEN 'unquote' THEN text ->> '$' WHEN 'unwrap' THEN (doc -> 'payload')::VARCHAR
        WHEN 'key_from_message' THEN json_merge_patch(doc, json_object(key_field, message_id))::VARCHAR
    END AS JSON) AS fixed
    FROM repairs
)
SELECT topic, partition_no, offset_no, repair, fixed ->> key_field AS id,
    CASE fixed ->> '__op' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'SNAPSHOT'
        ELSE if((fixed ->> '__op') IS NULL AND (fixed ->> '__deleted') = 'true', 'DELETE', 'INSERT') END AS cdc_op,
    CASE WHEN json_type(fixed -> '__source_ts_ms') IN ('BIGINT', 'UBIGINT')
        THEN epoch_ms((fixed ->> '__source_ts_ms')::BIGINT) END AS captured_at,
    len(json_keys(fixed))::INTEGER AS field_count, fixed::VARCHAR AS doc
FROM repaired WHERE id IS NOT NULL
