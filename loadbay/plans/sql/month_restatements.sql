SELECT month, file_id, row_number() OVER versions::INT AS version_no, row_count, fee_total,
    row_count - lag(row_count) OVER versions AS row_change,
    (fee_total - lag(fee_total) OVER versions)::DECIMAL(28, 2) AS fee_change,
    last_date,
    max(last_date) OVER versions > last_date AS went_back,
    arrival_no = max(arrival_no) OVER (PARTITION BY month) AS is_current
FROM (
    SELECT origin.month, origin.file_id, arrival_no, count(*) AS row_count,
        coalesce(sum(adminfee), 0)::DECIMAL(28, 2) AS fee_total, max(transactiondate) AS last_date
    FROM backlog_rows
    WHERE transactiondate IS NOT NULL
    GROUP BY ALL
)
WINDOW versions AS (PARTITION BY month ORDER BY arrival_no)
