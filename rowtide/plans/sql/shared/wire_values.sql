-- Each declared column that an image holds, decoded from wire form and written as text.
WITH images AS (
    SELECT log_pos, table_name, 'old' AS side, old_doc AS doc FROM row_changes
    UNION ALL SELECT log_pos, table_name, 'new', new_doc FROM row_changes
), fields AS (
    SELECT log_pos, side, column_name, column_type, is_business, doc ->> column_name AS text,
        json_type(doc, column_name) AS kind, CASE WHEN kind LIKE '%BIGINT' THEN TRY_CAST(text AS BIGINT) END AS number,
        CASE WHEN kind = 'VARCHAR' AND column_type = 'amount' THEN hex(try(from_base64(text))) END AS digits
    FROM images JOIN declared_columns USING (table_name)
    WHERE list_contains(json_keys(doc), column_name)
), signed AS (
    SELECT *, TRY_CAST('0x' || digits AS UBIGINT)::HUGEINT
        - if(digits >= '8' AND length(digits) <= 16, 1::HUGEINT << (4 * length(digits)), 0) AS cents
    FROM fields
)
SELECT log_pos, side, column_name, is_business, text IS NOT NULL AS is_given, CASE column_type
    WHEN 'date' THEN try(DATE '1970-01-01' + number::INTEGER)::VARCHAR
    WHEN 'timestamp' THEN try(make_timestamp(number))::VARCHAR
    WHEN 'amount' THEN TRY_CAST(cents::DECIMAL(30,0) * 0.01 AS DECIMAL(18,2))::VARCHAR
    ELSE CASE WHEN kind NOT IN ('ARRAY', 'OBJECT') THEN text END END AS value
FROM signed
