SELECT claim_id, CASE
        WHEN NOT c._deleted AND d.claim_id IS NULL THEN 'ghost'
        WHEN NOT c._deleted AND coalesce(d.cdc_op, 'DELETE') = 'DELETE' THEN 'delete_pending'
        WHEN d.cdc_op <> 'DELETE' AND c.claim_id IS NULL THEN 'not_merged'
        WHEN d.cdc_op <> 'DELETE' AND coalesce(c._deleted, true) THEN 'stuck_deleted'
        WHEN d.cdc_op <> 'DELETE'
            AND (c.member_id, c.provider_npi, c.service_date, c.billed_amount, c.paid_amount,
                c.claim_status, c.claim_type)
            IS DISTINCT FROM (d.member_id, d.provider_npi, d.service_date, d.billed_amount, d.paid_amount,
                d.claim_status, d.claim_type)
            THEN 'stale' END AS finding,
    c.paid_amount AS conformed_paid, d.paid_amount AS dynamic_paid, c.source_ts, d.captured_at
FROM conformed_claims c FULL JOIN newest_staged_claims d USING (claim_id) WHERE finding IS NOT NULL
