SELECT * FROM (
    SELECT *, CASE WHEN json_type(image -> key_field) NOT IN ('ARRAY', 'OBJECT') THEN image ->> key_field END AS id
    FROM (
        SELECT DISTINCT log_pos, op, tx_id, source_info.table_name AS table_name, source_info.ts_ms AS source_ts_ms,
            epoch_ms(source_info.ts_ms) AS source_ts,
            CASE WHEN try(json_type(before_row)) = 'OBJECT' THEN before_row END AS old_doc,
            CASE WHEN try(json_type(after_row)) = 'OBJECT' THEN after_row END AS new_doc,
            if(op = 'd', old_doc, new_doc) AS image,
            CASE source_info.table_name WHEN 'claims' THEN 'claim_id' WHEN 'members' THEN 'member_id'
                WHEN 'providers' THEN 'provider_npi' END AS key_field
        FROM change_envelopes WHERE source_info.schema_name = 'public' AND op IN ('c', 'u', 'd', 'r'))
) WHERE id IS NOT NULL
