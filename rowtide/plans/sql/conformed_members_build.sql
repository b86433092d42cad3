WITH staged AS (
    SELECT id, cdc_op, captured_at AS source_ts, first_name, last_name, dob, gender, state, plan_id, effective_date,
        coalesce(cdc_op <> 'DELETE' AND member_id IS NOT NULL, false) AS inserted
    FROM staged_rows WHERE table_name = 'members'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, staged_at DESC, data DESC, cdc_op DESC) = 1
), newest AS (
    SELECT id, cdc_op, source_ts, first_name, last_name, dob, gender, state, plan_id, effective_date
    FROM typed_changes WHERE table_name = 'members'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_ts DESC, offset_no DESC, partition_no DESC) = 1
), applied AS (
    SELECT n.* FROM newest n LEFT JOIN staged s USING (id) WHERE s.source_ts IS NULL OR n.source_ts >= s.source_ts
), merged AS (
    SELECT *, false AS _deleted FROM applied WHERE cdc_op <> 'DELETE'
    UNION ALL
    SELECT s.* EXCLUDE (inserted) REPLACE (a.cdc_op AS cdc_op, a.source_ts AS source_ts), true
    FROM staged s JOIN applied a USING (id) WHERE inserted AND a.cdc_op = 'DELETE'
    UNION ALL
    SELECT * EXCLUDE (inserted), false FROM staged ANTI JOIN applied USING (id) WHERE inserted
)
SELECT id AS member_id, first_name, last_name, dob, gender, state, plan_id, effective_date, cdc_op, source_ts, _deleted
FROM merged
