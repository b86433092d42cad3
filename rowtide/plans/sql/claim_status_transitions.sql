WITH runs AS (
    SELECT id, step, source_ts, if(cdc_op = 'DELETE', '(deleted)', coalesce(claim_status, '(none)')) AS entered
    FROM claim_steps QUALIFY entered IS DISTINCT FROM lag(entered) OVER (PARTITION BY id ORDER BY step)
), moves AS (
    SELECT id, entered AS from_state, lead(entered) OVER w AS to_state,
        (epoch_ms(lead(source_ts) OVER w) - epoch_ms(source_ts)) / 3600000 AS hours
    FROM runs WINDOW w AS (PARTITION BY id ORDER BY step)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id) AS claims, avg(hours) AS avg_wait_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS from_share
FROM moves WHERE to_state IS NOT NULL GROUP BY from_state, to_state
