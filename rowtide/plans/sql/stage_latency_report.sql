WITH spans AS (
    SELECT 'topic' AS stage, 1000 AS target, source_ts AS started, broker_ts AS ended FROM log_changes
    UNION ALL SELECT 'staging', 11000, captured_at, updated_at FROM all_staging
    UNION ALL SELECT 'conformed', 360000, source_ts, ingested_at FROM conformed_claims
), lags AS (
    SELECT *, floor((epoch_us(ended) - epoch_us(started)) / 1000)::BIGINT AS lag_ms FROM spans WHERE lag_ms IS NOT NULL
)
SELECT stage, started::DATE AS source_date, count(*) AS measured, count(*) FILTER (lag_ms < target) AS within_target,
    list(lag_ms ORDER BY lag_ms)[(measured + 1) // 2] AS p50_ms,
    list(lag_ms ORDER BY lag_ms)[(95 * measured + 99) // 100] AS p95_ms, max(lag_ms) AS max_ms
FROM lags GROUP BY stage, source_date
