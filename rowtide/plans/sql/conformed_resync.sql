WITH differences AS (
    SELECT claim_id, string_agg(column_name, ',' ORDER BY position) AS changed_columns
    FROM (SELECT claim_id, 'claims' AS table_name, to_json(t) AS a FROM (SELECT COLUMNS(*)::VARCHAR FROM claims) t)
    JOIN (SELECT claim_id, to_json(t) AS b FROM (SELECT COLUMNS(*)::VARCHAR FROM conformed_claims) t) USING (claim_id)
    JOIN declared_columns USING (table_name)
    WHERE is_business AND (a ->> column_name) IS DISTINCT FROM (b ->> column_name)
    GROUP BY claim_id
)
SELECT s.claim_id,
    CASE WHEN c.claim_id IS NULL THEN 'insert' WHEN coalesce(c._deleted, true) THEN 'revive'
        ELSE 'update' END AS action,
    coalesce(d.changed_columns, '') AS changed_columns, s.* EXCLUDE (claim_id, created_at, updated_at)
FROM claims s LEFT JOIN conformed_claims c ON c.claim_id = s.claim_id LEFT JOIN differences d ON d.claim_id = s.claim_id
WHERE coalesce(c._deleted, true) OR d.claim_id IS NOT NULL
UNION ALL
SELECT claim_id, 'delete', '', * EXCLUDE (claim_id, cdc_op, source_ts, ingested_at, _deleted)
FROM conformed_claims ANTI JOIN claims USING (claim_id) WHERE NOT coalesce(_deleted, false)
