WITH source AS (
    SELECT 'claims' AS table_name, claim_id AS id, to_json(t) AS a FROM (SELECT COLUMNS(*)::VARCHAR FROM claims) t
    UNION ALL SELECT 'members', member_id, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM members) t
    UNION ALL SELECT 'providers', provider_npi, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM providers) t
), replica AS (
    SELECT table_name, id, source_ts::TIMESTAMP AS replica_ts, CASE WHEN cdc_op <> 'DELETE' THEN to_json(t) END AS b
    FROM (SELECT COLUMNS(* EXCLUDE (doc, data))::VARCHAR FROM contenders WHERE place = 1) t
)
SELECT table_name, id, CASE WHEN b IS NULL THEN 'missing' WHEN a IS NULL THEN 'extra' ELSE 'different' END AS finding,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (a IS NOT NULL AND b IS NOT NULL), '')
        AS differing_columns,
    replica_ts
FROM source FULL JOIN replica USING (table_name, id) JOIN declared_columns USING (table_name)
WHERE (a IS NULL) <> (b IS NULL) OR (is_business AND (a ->> column_name) IS DISTINCT FROM (b ->> column_name))
GROUP BY ALL
