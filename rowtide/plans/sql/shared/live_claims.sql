SELECT *, date_trunc('month', service_date)::DATE AS service_month FROM conformed_claims WHERE NOT _deleted
