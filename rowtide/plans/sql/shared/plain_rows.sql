-- Each distinct payload in plain form, with the columns of all three tables typed.
WITH docs AS (
    SELECT doc FROM log_changes UNION SELECT data FROM all_staging UNION SELECT row_json FROM source_inserts
), fields AS (
    SELECT doc, unnest(json_transform(doc, '{
        "claim_id": "JSON", "member_id": "JSON", "provider_npi": "JSON", "service_date": "JSON",
        "discharge_date": "JSON", "diagnosis_code": "JSON", "procedure_code": "JSON", "billed_amount": "JSON",
        "allowed_amount": "JSON", "paid_amount": "JSON", "claim_status": "JSON", "claim_type": "JSON",
        "plan_id": "JSON", "copay_amount": "JSON", "replaces_claim_id": "JSON", "first_name": "JSON",
        "last_name": "JSON", "dob": "JSON", "gender": "JSON", "state": "JSON", "effective_date": "JSON",
        "provider_name": "JSON", "specialty": "JSON", "network_flag": "JSON", "created_at": "JSON",
        "updated_at": "JSON"}'))
    FROM docs WHERE try(json_type(doc)) = 'OBJECT'
), texts AS (
    SELECT doc,
        CASE WHEN json_type(COLUMNS(* EXCLUDE (doc))) NOT IN ('ARRAY', 'OBJECT')
            THEN COLUMNS(* EXCLUDE (doc)) ->> '$' END
    FROM fields
), shaped AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_date$|^dob$|_at$|_amount$')),
        regexp_extract(COLUMNS('_date$|^dob$'), '^\d{4}-\d\d-\d\d$'),
        regexp_extract(COLUMNS('_at$'), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}$'),
        regexp_extract(COLUMNS('_amount$'), '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$')
    FROM texts
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_date$|^dob$|_at$|_amount$')),
    TRY_CAST(COLUMNS('_date$|^dob$') AS DATE),
    TRY_CAST(COLUMNS('_at$') AS TIMESTAMP),
    TRY_CAST(COLUMNS('_amount$') AS DECIMAL(18,2)),
    TRY_CAST(shaped.billed_amount AS DECIMAL(38,0)) AS whole_billed,
    TRY_CAST(shaped.paid_amount AS DECIMAL(38,0)) AS whole_paid
FROM shaped
