SELECT * FROM member_trans UNION ALL SELECT * FROM staged_trans
