WITH reported AS (
    SELECT claim_type, date_trunc('month', service_date)::DATE AS service_month,
        date_diff('month', service_date, created_at::DATE) AS lag, coalesce(paid_amount, 0) AS paid
    FROM claims WHERE created_at < TIMESTAMP '2025-02-01' AND lag >= 0
)
SELECT claim_type, service_month, lag_months::INTEGER AS lag_months,
    count(*) FILTER (lag = lag_months) AS reported_claims,
    sum(if(lag = lag_months, paid, 0)) AS reported_paid, count(*) FILTER (lag <= lag_months) AS cumulative_claims,
    sum(if(lag <= lag_months, paid, 0)) AS cumulative_paid
FROM (
    SELECT *, unnest(generate_series(date_diff('month', service_month, DATE '2025-01-01'))) AS lag_months
    FROM reported)
GROUP BY ALL
