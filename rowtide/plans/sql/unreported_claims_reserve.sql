WITH reported AS (
    SELECT plan_id, date_trunc('month', service_date)::DATE AS service_month,
        date_diff('month', service_date, DATE '2025-01-01')::INTEGER AS age_months,
        date_diff('month', service_date, created_at::DATE) AS lag, coalesce(paid_amount, 0) AS paid
    FROM claims WHERE created_at < TIMESTAMP '2025-02-01' AND lag >= 0
), factors AS (
    SELECT plan_id, k,
        coalesce(sum(paid) FILTER (lag <= k + 1)::DOUBLE / nullif(sum(paid) FILTER (lag <= k), 0)::DOUBLE, 1) AS factor
    FROM (SELECT *, unnest(range(12)) AS k FROM reported) WHERE age_months > k GROUP BY ALL
), months AS (
    SELECT plan_id, service_month, age_months, sum(paid) AS reported_paid FROM reported GROUP BY ALL
)
SELECT m.*, coalesce(product(factor), 1) AS development_factor,
    reported_paid::DOUBLE * development_factor AS ultimate_paid
FROM months m LEFT JOIN factors f ON f.plan_id IS NOT DISTINCT FROM m.plan_id AND f.k >= m.age_months
GROUP BY m.plan_id, service_month, age_months, reported_paid
