WITH fields AS (
    SELECT table_name, id, source_ts, field_name, CASE json_type(doc, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM log_changes)
    WHERE field_name NOT IN ('__op', '__source_ts_ms', '__deleted', 'pipeline')
)
SELECT f.table_name, field_name, json_type, count(*) AS changes, count(DISTINCT id) AS ids,
    min(source_ts) AS first_seen, max(source_ts) AS last_seen, d.column_name IS NOT NULL AS declared
FROM fields f LEFT JOIN declared_columns d ON d.table_name = f.table_name AND d.column_name = f.field_name
GROUP BY ALL
