WITH kept AS (
    SELECT * FROM typed_changes WHERE table_name = 'claims'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT id AS claim_id,
    CASE 'DELETE' WHEN n.cdc_op THEN 'wrongly_live' WHEN k.cdc_op THEN 'wrongly_deleted' ELSE 'outdated' END AS effect,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER ('DELETE' NOT IN (n.cdc_op, k.cdc_op)), '')
        AS differing_columns,
    if(k.cdc_op = 'DELETE', NULL, k.claim_status) AS legacy_status,
    if(n.cdc_op = 'DELETE', NULL, n.claim_status) AS standard_status,
    if(k.cdc_op = 'DELETE', NULL, k.paid_amount) AS legacy_paid,
    if(n.cdc_op = 'DELETE', NULL, n.paid_amount) AS standard_paid
FROM kept k JOIN newest_changes n USING (table_name, id) JOIN declared_columns USING (table_name)
WHERE if('DELETE' IN (n.cdc_op, k.cdc_op), n.cdc_op <> k.cdc_op,
    is_business AND (to_json(k) ->> column_name) IS DISTINCT FROM (to_json(n) ->> column_name))
GROUP BY ALL
