WITH linked AS (
    SELECT *, lag(log_pos) OVER w AS previous_pos, lag(op) OVER w AS previous_op
    FROM row_changes WINDOW w AS (PARTITION BY table_name, id ORDER BY log_pos)
), stamps AS (
    SELECT log_pos, side, TRY_CAST(value AS TIMESTAMP) AS stamp FROM wire_values WHERE column_name = 'updated_at'
)
SELECT l.log_pos, table_name, id, previous_pos, e.stamp AS expected_updated_at, f.stamp AS found_updated_at
FROM linked l
JOIN stamps e ON e.log_pos = l.previous_pos AND e.side = 'new'
JOIN stamps f ON f.log_pos = l.log_pos AND f.side = 'old'
WHERE op IN ('u', 'd') AND previous_op <> 'd' AND e.stamp <> f.stamp
