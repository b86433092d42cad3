SELECT * FROM staged_rows WHERE table_name = 'claims' AND claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY captured_at DESC, staged_at DESC, data DESC, cdc_op DESC) = 1
