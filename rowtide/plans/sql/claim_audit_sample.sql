SELECT claim_id, claim_type, claim_status, paid_amount,
    (row_number() OVER (w ORDER BY sha256('audit-1:' || claim_id), claim_id))::INTEGER AS draw_no,
    count(*) OVER w AS stratum_claims, stratum_claims / least(stratum_claims, 50) AS weight
FROM live_claims WHERE claim_status IN ('APPROVED', 'DENIED')
WINDOW w AS (PARTITION BY claim_type, claim_status) QUALIFY draw_no <= 50
