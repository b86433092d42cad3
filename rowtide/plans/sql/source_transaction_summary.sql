SELECT tx_id, min(log_pos) AS first_pos, max(log_pos) AS last_pos, max(source_ts) AS committed_at,
    count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT (table_name, id)) AS rows_touched,
    string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names
FROM row_changes WHERE op <> 'r' AND tx_id IS NOT NULL GROUP BY tx_id
