WITH days AS (
    SELECT agentid, transactiondate, officeno, sum(count(*)) OVER (PARTITION BY agentid, transactiondate) AS day_rows
    FROM member_trans
    WHERE agentid IS NOT NULL AND officeno IS NOT NULL AND transactiondate IS NOT NULL
    GROUP BY agentid, transactiondate, officeno
    QUALIFY row_number() OVER (PARTITION BY agentid, transactiondate ORDER BY count(*) DESC, officeno) = 1
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY agentid ORDER BY transactiondate)
            - row_number() OVER (PARTITION BY agentid, officeno ORDER BY transactiondate) AS island
    FROM days
)
SELECT agentid, row_number() OVER (PARTITION BY agentid ORDER BY min(transactiondate))::INT AS spell_no, officeno,
    min(transactiondate) AS first_date, max(transactiondate) AS last_date,
    count(*) AS active_days, sum(day_rows)::BIGINT AS row_count
FROM islands
GROUP BY agentid, officeno, island
