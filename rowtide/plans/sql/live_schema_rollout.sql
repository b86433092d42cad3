SELECT id AS claim_id, source_ts, claim_status, paid_amount, copay_amount, replaces_claim_id,
    CASE WHEN json_type(doc, 'modifiers') = 'ARRAY'
        AND len(list_filter(json_type(doc, '$.modifiers[*]'), lambda kind: kind <> 'VARCHAR')) = 0
        THEN coalesce(array_to_string(doc ->> '$.modifiers[*]', ','), '') END AS modifiers,
    if(broker_ts < TIMESTAMP '2024-11-01', 'promotion', 'stream') AS filled_by
FROM newest_changes WHERE table_name = 'claims' AND cdc_op <> 'DELETE'
