WITH submitted AS (
    SELECT * FROM claim_steps WHERE cdc_op = 'INSERT' QUALIFY step = min(step) OVER (PARTITION BY id)
), versions AS (
    SELECT * FROM typed_changes WHERE source_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id, source_ts ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT s.claim_id, s.source_ts AS submitted_at, s.provider_npi, s.member_id,
    coalesce(p.cdc_op <> 'DELETE', false) AS provider_found, coalesce(m.cdc_op <> 'DELETE', false) AS member_found,
    if(provider_found, p.network_flag, NULL) AS network_flag, if(member_found, m.plan_id, NULL) AS member_plan_id
FROM submitted s
ASOF LEFT JOIN (FROM versions WHERE table_name = 'providers') p ON p.id = s.provider_npi AND p.source_ts <= s.source_ts
ASOF LEFT JOIN (FROM versions WHERE table_name = 'members') m ON m.id = s.member_id AND m.source_ts <= s.source_ts
