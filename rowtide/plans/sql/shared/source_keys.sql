SELECT 'claims' AS table_name, claim_id AS id FROM claims
UNION ALL SELECT 'members', member_id FROM members
UNION ALL SELECT 'providers', provider_npi FROM providers
