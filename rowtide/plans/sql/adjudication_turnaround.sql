WITH submissions AS (
    SELECT * FROM claim_steps WHERE cdc_op = 'INSERT' QUALIFY step = min(step) OVER (PARTITION BY id)
), outcomes AS (
    SELECT date_trunc('month', s.source_ts)::DATE AS submitted_month, s.claim_type, d.claim_status,
        epoch_ms(d.source_ts) - epoch_ms(s.source_ts) AS wait
    FROM submissions s
    ASOF LEFT JOIN (FROM claim_steps WHERE cdc_op <> 'DELETE' AND claim_status IN ('APPROVED', 'DENIED')) d
        ON d.id = s.id AND d.step >= s.step
)
SELECT submitted_month, claim_type, count(*) AS submitted, count(wait) AS decided,
    count(*) FILTER (claim_status = 'DENIED') AS denied_first,
    list(wait ORDER BY wait)[(decided + 1) // 2] AS median_ms,
    list(wait ORDER BY wait)[(9 * decided + 9) // 10] AS p90_ms
FROM outcomes GROUP BY submitted_month, claim_type
