SELECT log_pos, column_name, table_name, id, source_ts, o.value AS old_value, n.value AS new_value
FROM wire_values o JOIN wire_values n USING (log_pos, column_name) JOIN row_changes USING (log_pos)
WHERE op = 'u' AND o.side = 'old' AND n.side = 'new' AND o.is_business AND o.value IS DISTINCT FROM n.value
