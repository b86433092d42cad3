SELECT 'claims' AS table_name, * FROM staging_claims
UNION ALL SELECT 'members', * FROM staging_members
UNION ALL SELECT 'providers', * FROM staging_providers
