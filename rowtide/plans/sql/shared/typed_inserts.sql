SELECT i.*, p.*, to_json(p) AS typed,
    CASE table_name WHEN 'claims' THEN claim_id WHEN 'members' THEN member_id ELSE provider_npi END AS id
FROM source_inserts i LEFT JOIN plain_rows p ON p.doc = i.row_json
