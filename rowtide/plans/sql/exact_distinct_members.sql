SELECT ['plan_month', 'plan', 'month', 'all'][grouping(plan_id, service_month) + 1] AS grain, plan_id, service_month,
    count(*) AS total_claims, count(DISTINCT member_id) AS members
FROM live_claims WHERE member_id IS NOT NULL GROUP BY CUBE (plan_id, service_month) HAVING count(*) > 0
