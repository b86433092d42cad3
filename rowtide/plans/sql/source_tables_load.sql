SELECT 'claims' AS table_name, claim_id AS id, NULL::BIGINT AS insert_no, claim_status AS status, billed_amount,
    created_at, updated_at
FROM claims
UNION ALL SELECT 'members', member_id, NULL, NULL, NULL, created_at, updated_at FROM members
UNION ALL SELECT 'providers', provider_npi, NULL, network_flag, NULL, created_at, updated_at FROM providers
UNION ALL
SELECT table_name, id, insert_no,
    CASE table_name WHEN 'claims' THEN if('claim_status' IN json_keys(doc), claim_status, 'PENDING')
        WHEN 'providers' THEN if('network_flag' IN json_keys(doc), network_flag, 'IN') END,
    CASE table_name WHEN 'claims' THEN billed_amount END,
    if('created_at' IN json_keys(doc), created_at, TIMESTAMP '2025-03-01'),
    if('updated_at' IN json_keys(doc), updated_at, TIMESTAMP '2025-03-01')
FROM valid_inserts WHERE is_inserted
