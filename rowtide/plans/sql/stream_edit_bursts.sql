WITH spaced AS (
    SELECT *,
        source_ts >= lag(source_ts) OVER (PARTITION BY table_name, id ORDER BY source_ts) + INTERVAL 30 MINUTE AS opens
    FROM log_changes WHERE source_ts IS NOT NULL AND cdc_op <> 'SNAPSHOT'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_name, id ORDER BY source_ts) AS session_no FROM spaced
)
SELECT table_name, id, min(source_ts) AS session_start, max(source_ts) AS session_end, count(*) AS changes,
    count(*) FILTER (cdc_op = 'DELETE') AS deletes
FROM numbered GROUP BY table_name, id, session_no HAVING count(*) >= 3
