SELECT c.partition_no, c.offset_no, c.claim_id, if(c.cdc_op = 'DELETE', 'deleted', 'denied') AS alert,
    c.source_ts AS reversed_at, p.source_ts AS previous_ts, p.paid_amount AS paid_at_risk
FROM claim_steps c JOIN claim_steps p ON p.id = c.id AND p.step = c.step - 1
WHERE p.cdc_op <> 'DELETE' AND p.claim_status = 'APPROVED' AND p.paid_amount > 0
    AND (c.cdc_op = 'DELETE' OR c.claim_status = 'DENIED')
