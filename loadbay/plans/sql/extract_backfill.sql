SELECT b.* EXCLUDE (month) FROM base_rows b ANTI JOIN backlog_rows n ON b.month = n.origin.month
UNION ALL
SELECT * EXCLUDE (arrival_no, modified_at, origin)
FROM backlog_rows
QUALIFY transactiondate IS NULL OR arrival_no = max(arrival_no) OVER (PARTITION BY origin.month)
