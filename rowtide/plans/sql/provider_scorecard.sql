SELECT provider_npi, specialty, network_flag, count(claim_id) AS total_claims,
    count(DISTINCT member_id) AS distinct_members, coalesce(sum(billed_amount), 0) AS total_billed,
    coalesce(sum(paid_amount), 0) AS total_paid,
    count(*) FILTER (claim_status = 'DENIED') / nullif(total_claims, 0) AS denial_rate,
    sum(count(*) FILTER (claim_status = 'DENIED')) OVER w / nullif(sum(count(claim_id)) OVER w, 0)
        AS specialty_denial_rate,
    rank() OVER (w ORDER BY total_paid DESC) AS paid_rank
FROM providers LEFT JOIN live_claims USING (provider_npi)
GROUP BY provider_npi, specialty, network_flag WINDOW w AS (PARTITION BY specialty)
