SELECT field_name, field_value, sum(copies)::BIGINT AS changes, any_value(total_changes)::BIGINT AS total_changes
FROM (
    SELECT claim_id, member_id, provider_npi, copies, sum(copies) OVER () AS total_changes
    FROM typed_changes WHERE table_name = 'claims'
) UNPIVOT (field_value FOR field_name IN (claim_id, member_id, provider_npi))
GROUP BY field_name, field_value
