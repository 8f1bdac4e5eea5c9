SELECT * FROM member_trans ANTI JOIN staged_trans USING (memberno, transactiondate, transtype)
UNION ALL
SELECT * FROM staged_trans
