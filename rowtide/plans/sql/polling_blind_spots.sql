WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, id, time_bucket(INTERVAL 5 MINUTE, source_ts)
        ORDER BY source_ts DESC, offset_no DESC, partition_no DESC) = 1 AS is_final
    FROM log_changes WHERE source_ts IS NOT NULL AND cdc_op <> 'SNAPSHOT'
)
SELECT table_name, source_ts::DATE AS source_date, count(*) AS changes, count(*) FILTER (cdc_op = 'DELETE') AS deletes,
    count(*) FILTER (cdc_op <> 'DELETE' AND NOT is_final) AS overwritten,
    count(*) FILTER (cdc_op <> 'DELETE' AND is_final) AS visible, (deletes + overwritten) / changes AS missed_share
FROM marked GROUP BY table_name, source_date
