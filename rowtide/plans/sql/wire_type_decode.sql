SELECT * FROM wire_claims
