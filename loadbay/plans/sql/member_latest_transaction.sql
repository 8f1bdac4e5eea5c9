SELECT memberno, count(*) OVER member AS row_count,
    coalesce(sum(adminfee) OVER member, 0)::DECIMAL(28, 2) AS fee_total,
    min(transactiondate) OVER member AS first_date, max(transactiondate) OVER member AS last_date,
    transtype, clubno, agentid, arindicator
FROM member_trans
WHERE memberno IS NOT NULL
WINDOW member AS (PARTITION BY memberno)
QUALIFY row_number() OVER (
    PARTITION BY memberno
    ORDER BY transactiondate DESC NULLS LAST,
        transtype NULLS LAST, clubno NULLS LAST, agentid NULLS LAST, arindicator NULLS LAST
) = 1
