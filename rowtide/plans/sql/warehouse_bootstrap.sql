SELECT 'CDC_STAGING' AS layer, 'CLAIMS' AS object_name, count(*) AS row_count FROM staging_claims
UNION ALL SELECT 'CDC_STAGING', 'MEMBERS', count(*) FROM staging_members
UNION ALL SELECT 'CDC_STAGING', 'PROVIDERS', count(*) FROM staging_providers
UNION ALL SELECT 'CONFORMED', 'CLAIMS', count(*) FROM conformed_claims
UNION ALL SELECT 'CONFORMED', 'CLAIMS_DYNAMIC', count(*) FROM newest_staged_claims
UNION ALL SELECT 'ANALYTICS', 'DAILY_CLAIM_SUMMARY', count(*)
FROM (SELECT DISTINCT service_date, claim_type, claim_status FROM newest_staged_claims WHERE cdc_op <> 'DELETE')
