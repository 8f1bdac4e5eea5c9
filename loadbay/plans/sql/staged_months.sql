SELECT month, count(*) AS row_count, count(DISTINCT transactiondate) AS day_count,
    min(transactiondate) AS first_date, max(transactiondate) AS last_date
FROM staging_rows
GROUP BY month
