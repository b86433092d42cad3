WITH cover AS (
    SELECT plan_id, member_id, service_month, effective_date <= service_month AS covered
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-10-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS service_month
        FROM members WHERE plan_id IS NOT NULL)
)
SELECT m.plan_id, service_month, count(DISTINCT member_id) FILTER (covered) AS covered_members,
    count(claim_id) FILTER (covered) AS total_claims, coalesce(sum(paid_amount) FILTER (covered), 0) AS total_paid,
    total_paid::DOUBLE / nullif(covered_members, 0) AS paid_per_member,
    1000 * total_claims / nullif(covered_members, 0) AS claims_per_1000
FROM cover m LEFT JOIN live_claims USING (member_id, service_month) GROUP BY m.plan_id, service_month
