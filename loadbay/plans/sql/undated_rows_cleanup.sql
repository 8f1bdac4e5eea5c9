SELECT * FROM member_trans WHERE transactiondate IS NOT NULL
UNION ALL
SELECT DISTINCT * FROM member_trans WHERE transactiondate IS NULL
