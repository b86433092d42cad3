WITH current AS (SELECT * FROM newest_changes WHERE cdc_op <> 'DELETE')
SELECT c.claim_id, c.member_id, c.provider_npi, c.claim_status, c.paid_amount, m.id IS NOT NULL AS member_found,
    m.state AS member_state, m.plan_id AS member_plan_id,
    p.id IS NOT NULL AS provider_found, p.specialty, p.network_flag
FROM current c
LEFT JOIN current m ON m.table_name = 'members' AND m.id = c.member_id
LEFT JOIN current p ON p.table_name = 'providers' AND p.id = c.provider_npi
WHERE c.table_name = 'claims'
