WITH deciding AS (
    SELECT * FROM wire_claims WHERE source_ts >= TIMESTAMP '2025-02-10'
    QUALIFY log_pos = max(log_pos) OVER (PARTITION BY claim_id)
)
SELECT *, NULL::BIGINT AS log_pos FROM claims ANTI JOIN deciding USING (claim_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, source_ts, unreadable_fields) FROM deciding WHERE op <> 'd'
