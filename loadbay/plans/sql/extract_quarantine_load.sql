WITH good AS (
    SELECT * FROM sales_file_rows WHERE origin.surplus = 0 AND transactiondate IS NOT NULL AND NOT origin.bad_fee
)
SELECT b.* EXCLUDE (month) FROM base_rows b ANTI JOIN good g ON b.month = g.origin.month
UNION ALL
SELECT * EXCLUDE (complete, origin) FROM good
