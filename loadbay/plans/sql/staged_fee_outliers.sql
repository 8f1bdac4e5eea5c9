SELECT clubno, memberno, transactiondate, transtype, adminfee, usual_fee
FROM staged_trans
JOIN (
    SELECT transtype, quantile_disc(abs(adminfee), 0.5) AS usual_fee
    FROM member_trans
    WHERE adminfee <> 0
    GROUP BY transtype
) USING (transtype)
WHERE abs(adminfee) > 20 * usual_fee::DECIMAL(28, 2)
