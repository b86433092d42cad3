WITH moved AS (
    SELECT source_ts::DATE AS posting_date, if(cdc_op = 'DELETE', lag(plan_id) OVER w, plan_id) AS plan_id,
        if(step = 1, if(cdc_op = 'INSERT', balance, 0), balance - lag(balance) OVER w) AS movement
    FROM (SELECT *, if(cdc_op = 'DELETE', 0, coalesce(paid_amount, 0))::DECIMAL(30,2) AS balance FROM claim_steps)
    WINDOW w AS (PARTITION BY id ORDER BY step)
)
SELECT posting_date, plan_id, count(*) AS movements, sum(greatest(movement, 0)) AS paid_out,
    sum(least(movement, 0)) AS taken_back, sum(movement) AS net_paid
FROM moved WHERE movement <> 0 GROUP BY ALL
