-- All violations except duplicate keys.
SELECT * FROM (
    SELECT insert_no, table_name, NULL AS column_name,
        CASE WHEN coalesce(table_name, '') NOT IN ('claims', 'members', 'providers') THEN 'unknown_table'
            WHEN doc IS NULL THEN 'not_object' END AS violation
    FROM typed_inserts
    UNION ALL
    SELECT insert_no, table_name, column_name, CASE
        WHEN (doc ->> column_name) IS NULL THEN if(position = 1 OR column_name = 'member_id', 'not_null', NULL)
        WHEN (typed ->> column_name) IS NULL THEN 'bad_value'
        WHEN length(doc ->> column_name) > max_length THEN 'too_long' END
    FROM typed_inserts JOIN declared_columns USING (table_name) WHERE doc IS NOT NULL
) WHERE violation IS NOT NULL
