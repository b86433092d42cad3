WITH days AS (
    SELECT unnest(generate_series(min(source_ts)::DATE, max(source_ts)::DATE, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM claim_steps
), spells AS (
    SELECT id, billed_amount, source_ts::DATE AS since,
        lead(source_ts::DATE) OVER (PARTITION BY id ORDER BY step) AS until
    FROM claim_steps QUALIFY cdc_op <> 'DELETE' AND claim_status IN ('PENDING', 'IN_REVIEW', 'APPEALED')
), open_days AS (
    SELECT backlog_date, id, billed_amount,
        lag(backlog_date) OVER (PARTITION BY id ORDER BY backlog_date) IS DISTINCT FROM backlog_date - 1 AS is_new
    FROM days JOIN spells ON backlog_date >= since AND backlog_date < coalesce(until, DATE 'infinity')
)
SELECT backlog_date, count(id) AS open_claims, coalesce(sum(billed_amount), 0) AS open_billed,
    count(*) FILTER (is_new) AS opened,
    lag(count(id), 1, 0) OVER (ORDER BY backlog_date) + opened - open_claims AS closed
FROM days LEFT JOIN open_days USING (backlog_date) GROUP BY backlog_date
