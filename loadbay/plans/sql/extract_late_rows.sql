WITH days AS (SELECT DISTINCT arrival_no, origin.month, transactiondate FROM backlog_rows)
SELECT origin.file_id, origin.line_no, memberno, transactiondate, transtype, adminfee,
    (modified_at::DATE - transactiondate)::INT AS days_late
FROM backlog_rows r
WHERE memberno IS NOT NULL AND transtype IS NOT NULL
    AND EXISTS (
        SELECT 1 FROM days e
        WHERE e.arrival_no < r.arrival_no AND e.month = r.origin.month AND e.transactiondate > r.transactiondate
    )
    AND NOT EXISTS (
        SELECT 1 FROM backlog_rows e
        WHERE e.arrival_no < r.arrival_no
            AND e.memberno = r.memberno AND e.transactiondate = r.transactiondate AND e.transtype = r.transtype
    )
