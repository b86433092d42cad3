-- Here as elsewhere, DESC puts nulls last.
SELECT * FROM typed_changes
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY source_ts DESC, offset_no DESC, partition_no DESC) = 1
