SELECT 'cdc.public.' || name AS topic, id, 'r' AS op, 1739145600000 AS source_ts_ms, field_count, row_updated_at
FROM (
    SELECT 'claims' AS name, claim_id AS id, 19 AS field_count, updated_at AS row_updated_at FROM claims
    UNION ALL SELECT 'members', member_id, 14, updated_at FROM members
    UNION ALL SELECT 'providers', provider_npi, 11, updated_at FROM providers)
