WITH changes AS (
    SELECT upper(table_name) AS name, id, cdc_op, source_ts, cdc_op = 'DELETE' AS deleted,
        CASE table_name WHEN 'claims' THEN claim_status WHEN 'members' THEN plan_id ELSE network_flag END AS attribute,
        if(table_name = 'claims', paid_amount, NULL)::DECIMAL(38,2) AS paid_amount,
        row_number() OVER (PARTITION BY table_name, id ORDER BY source_ts DESC, offset_no DESC, partition_no DESC) AS age
    FROM typed_changes
), newest AS (
    SELECT * EXCLUDE (age) FROM changes WHERE age = 1
), last_values AS (
    SELECT * FROM changes WHERE NOT deleted QUALIFY age = min(age) OVER (PARTITION BY name, id)
)
SELECT 'CDC_STAGING.' || name AS object_name, * EXCLUDE (name) FROM newest
UNION ALL
SELECT 'CONFORMED.CLAIMS_DYNAMIC', * EXCLUDE (name) FROM newest WHERE name = 'CLAIMS'
UNION ALL
SELECT 'CONFORMED.' || name, id, n.cdc_op, n.source_ts, n.deleted, v.attribute, v.paid_amount
FROM newest n JOIN last_values v USING (name, id)
UNION ALL
SELECT 'ANALYTICS.DAILY_CLAIM_SUMMARY', NULL, NULL, NULL, NULL, NULL, sum(paid_amount)
FROM newest WHERE name = 'CLAIMS' AND NOT deleted
