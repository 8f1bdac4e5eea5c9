WITH codes AS (
    SELECT is_staged, transactiondate, column_name, code
    FROM (SELECT false AS is_staged, * FROM member_trans UNION ALL SELECT true, * FROM staged_trans)
    UNPIVOT (code FOR column_name IN (
        clubno, regionno, agenttype, campaigncode, campaigntype, salesregion, officeno, jobcode, rolecode, transtype
    ))
)
SELECT column_name, code, count(*) AS row_count, min(transactiondate) AS first_date
FROM (SELECT * FROM codes WHERE is_staged)
ANTI JOIN (SELECT * FROM codes WHERE NOT is_staged) USING (column_name, code)
GROUP BY ALL
