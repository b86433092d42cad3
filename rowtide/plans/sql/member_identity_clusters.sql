WITH RECURSIVE tidy AS (
    SELECT member_id, dob, nullif(translate(
        trim(COLUMNS('_name$|^state$'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM members
), links AS (
    SELECT a.member_id AS one, b.member_id AS other FROM tidy a JOIN tidy b USING (dob)
    WHERE if(a.first_name = b.first_name, 1, 0) + if(a.last_name = b.last_name, 1, 0) + if(a.state = b.state, 1, 0) >= 2
), reach AS (
    SELECT member_id, member_id AS reached FROM members
    UNION
    SELECT member_id, other FROM reach JOIN links ON one = reached
)
SELECT member_id, min(reached) AS person_id, count(*) AS person_size FROM reach GROUP BY member_id
