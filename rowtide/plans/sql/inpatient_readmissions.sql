WITH admissions AS (
    SELECT * FROM live_claims
    WHERE claim_type = 'inpatient' AND member_id IS NOT NULL AND discharge_date >= service_date
), starts AS (
    SELECT DISTINCT member_id, service_date AS admit_date FROM admissions a
    WHERE NOT EXISTS (
        FROM admissions b
        WHERE b.member_id = a.member_id AND b.service_date < a.service_date AND b.discharge_date >= a.service_date)
), stays AS (
    SELECT a.member_id, admit_date, max(discharge_date) AS discharge_date, count(*) AS total_claims,
        coalesce(sum(paid_amount), 0) AS total_paid
    FROM admissions a ASOF JOIN starts s ON s.member_id = a.member_id AND s.admit_date <= a.service_date GROUP BY ALL
)
SELECT *,
    (lead(admit_date) OVER (PARTITION BY member_id ORDER BY admit_date) - discharge_date)::INTEGER AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted
FROM stays
