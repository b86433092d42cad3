WITH touched AS (
    SELECT DISTINCT table_name, source_ts::DATE AS changed_on, id FROM log_changes WHERE source_ts IS NOT NULL
)
SELECT table_name, source_date, count(DISTINCT id) FILTER (changed_on = source_date) AS ids_1d,
    count(DISTINCT id) FILTER (changed_on > source_date - 7) AS ids_7d, count(DISTINCT id) AS ids_30d
FROM (SELECT DISTINCT table_name, changed_on AS source_date FROM touched) JOIN touched USING (table_name)
WHERE changed_on BETWEEN source_date - 29 AND source_date GROUP BY ALL
