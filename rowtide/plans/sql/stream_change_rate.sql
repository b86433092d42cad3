SELECT table_name, date_trunc('hour', source_ts) AS window_start, count(*) FILTER (cdc_op = 'INSERT') AS inserts,
    count(*) FILTER (cdc_op = 'UPDATE') AS updates, count(*) FILTER (cdc_op = 'DELETE') AS deletes,
    count(*) FILTER (cdc_op = 'SNAPSHOT') AS snapshots,
    count(*) FILTER (broker_ts > source_ts + INTERVAL 60 SECOND) AS delayed,
    max(floor((epoch_us(broker_ts) - epoch_us(source_ts)) / 1000))::BIGINT AS max_lag_ms
FROM log_changes WHERE source_ts IS NOT NULL GROUP BY ALL
