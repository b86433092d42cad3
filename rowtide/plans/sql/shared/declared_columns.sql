SELECT table_name, position, entry[1] AS column_name, TRY_CAST(entry[2] AS INTEGER) AS max_length,
    if(max_length IS NULL, entry[2], 'string') AS column_type,
    position > 1 AND column_type <> 'timestamp' AS is_business
FROM (
    SELECT table_name, generate_subscripts(entries, 1) AS position, string_split(unnest(entries), ' ') AS entry
    FROM (VALUES
        ('claims', ['claim_id 50', 'member_id 50', 'provider_npi 20', 'service_date date', 'discharge_date date',
            'diagnosis_code 20', 'procedure_code 20', 'billed_amount amount', 'allowed_amount amount',
            'paid_amount amount', 'claim_status 20', 'claim_type 20', 'plan_id 50', 'created_at timestamp',
            'updated_at timestamp']),
        ('members', ['member_id 50', 'first_name 100', 'last_name 100', 'dob date', 'gender 10', 'state 5',
            'plan_id 50', 'effective_date date', 'created_at timestamp', 'updated_at timestamp']),
        ('providers', ['provider_npi 20', 'provider_name 200', 'specialty 100', 'network_flag 5', 'state 5',
            'created_at timestamp', 'updated_at timestamp'])
    ) AS declared(table_name, entries))
