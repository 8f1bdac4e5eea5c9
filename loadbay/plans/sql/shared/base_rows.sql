SELECT *, strftime(transactiondate, '%Y%m') AS month FROM member_trans
