WITH states AS (
    SELECT id, source_ts, cdc_op = 'DELETE' AS deletes,
        row_number() OVER (PARTITION BY id ORDER BY source_ts, offset_no, partition_no) AS step,
        struct_pack(first_name, last_name, dob, gender, state, plan_id, effective_date) AS business
    FROM typed_changes WHERE table_name = 'members' AND source_ts IS NOT NULL
), boundaries AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY step)
    QUALIFY deletes OR step = 1 OR lag(deletes) OVER w OR lag(business) OVER w IS DISTINCT FROM business
)
SELECT id AS member_id, count(*) FILTER (NOT deletes) OVER w AS version_no, source_ts AS valid_from,
    lead(source_ts) OVER w AS valid_to, lead(deletes, 1, false) OVER w AS ended_by_delete, business.*
FROM boundaries WINDOW w AS (PARTITION BY id ORDER BY step) QUALIFY NOT deletes
