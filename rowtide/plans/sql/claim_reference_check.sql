SELECT claim_id, finding, member_id, provider_npi, paid_amount
FROM (
    SELECT c.*, unnest([
        if(m.member_id IS NULL, 'unknown_member', NULL),
        if(c.provider_npi IS NOT NULL AND p.provider_npi IS NULL, 'unknown_provider', NULL),
        if(service_date < effective_date, 'before_coverage', NULL),
        if(c.plan_id <> m.plan_id, 'plan_mismatch', NULL),
        if(discharge_date < service_date, 'discharge_before_service', NULL)]) AS finding
    FROM live_claims c LEFT JOIN members m USING (member_id) LEFT JOIN providers p USING (provider_npi))
WHERE finding IS NOT NULL
