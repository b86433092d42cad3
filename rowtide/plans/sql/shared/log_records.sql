-- Every distinct record of the log, with its kind and, for a change, its id, operation and source time.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text,
        CASE WHEN topic IN ('cdc.public.claims', 'cdc.public.members', 'cdc.public.providers')
            THEN split_part(topic, '.', 3) END AS table_name
    FROM (SELECT *, count(*) AS copies FROM topic_records GROUP BY ALL)
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc,
        CASE table_name WHEN 'claims' THEN 'claim_id' WHEN 'members' THEN 'member_id'
            WHEN 'providers' THEN 'provider_npi' END AS key_field
    FROM texts
)
SELECT *,
    CASE WHEN json_type(doc -> key_field) NOT IN ('ARRAY', 'OBJECT') THEN doc ->> key_field END AS id,
    CASE WHEN msg_value IS NULL OR text = '' OR try(json_type(text)) = 'NULL' THEN 'tombstone'
        WHEN id IS NOT NULL THEN 'change' ELSE 'broken' END AS kind,
    CASE doc ->> '__op' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'SNAPSHOT'
        ELSE if((doc ->> '__op') IS NULL AND (doc ->> '__deleted') = 'true', 'DELETE', 'INSERT') END AS cdc_op,
    CASE WHEN json_type(doc -> '__source_ts_ms') IN ('BIGINT', 'UBIGINT')
        THEN epoch_ms((doc ->> '__source_ts_ms')::BIGINT) END AS source_ts
FROM objects
