SELECT claim_type, network_flag, list(paid_amount ORDER BY paid_amount) AS payments
FROM live_claims LEFT JOIN providers USING (provider_npi)
WHERE claim_status = 'APPROVED' AND paid_amount IS NOT NULL GROUP BY ALL
