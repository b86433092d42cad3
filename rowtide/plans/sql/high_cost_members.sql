SELECT plan_id, service_year, member_id,
    (row_number() OVER (w ORDER BY total_paid DESC, member_id))::INTEGER AS cost_rank,
    total_claims, total_paid, total_paid::DOUBLE / nullif(sum(total_paid) OVER w, 0)::DOUBLE AS paid_share
FROM (
    SELECT plan_id, year(service_date)::INTEGER AS service_year, member_id, count(*) AS total_claims,
        coalesce(sum(paid_amount), 0) AS total_paid
    FROM live_claims WHERE member_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY plan_id, service_year) QUALIFY cost_rank <= 20
