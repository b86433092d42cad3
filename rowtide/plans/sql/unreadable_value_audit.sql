WITH checked AS (
    SELECT table_name, id, doc, to_json(s) AS typed FROM staged_rows s
    WHERE doc IS NOT NULL AND cdc_op IS DISTINCT FROM 'DELETE'
), states AS (
    SELECT table_name, column_name, id, CASE WHEN id IS NULL THEN NULL
        WHEN NOT list_contains(json_keys(doc), column_name) THEN 'absent'
        WHEN (doc ->> column_name) IS NULL THEN 'json_null'
        WHEN (typed ->> column_name) IS NULL THEN 'unreadable' ELSE 'readable' END AS state
    FROM declared_columns LEFT JOIN checked USING (table_name)
)
SELECT table_name, column_name, count(id) AS rows_checked, count(*) FILTER (state = 'absent') AS absent,
    count(*) FILTER (state = 'json_null') AS json_null, count(*) FILTER (state = 'unreadable') AS unreadable,
    count(*) FILTER (state = 'readable') AS readable, min(id) FILTER (state = 'unreadable') AS first_bad_id
FROM states GROUP BY ALL
