SELECT transactiondate, clubno, count(*) AS row_count, coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total,
    count(*) FILTER (adminfee < 0) AS refund_rows
FROM member_trans
GROUP BY ALL
