SELECT * FROM insert_violations
UNION ALL
SELECT insert_no, table_name, column_name, 'duplicate_key'
FROM valid_inserts JOIN declared_columns USING (table_name) WHERE position = 1 AND NOT is_inserted
