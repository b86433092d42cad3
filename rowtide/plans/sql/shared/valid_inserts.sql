SELECT i.*, k.id IS NULL AND insert_no = min(insert_no) OVER (PARTITION BY i.table_name, i.id) AS is_inserted
FROM typed_inserts i LEFT JOIN source_keys k ON k.table_name = i.table_name AND k.id = i.id
WHERE insert_no NOT IN (SELECT insert_no FROM insert_violations)
