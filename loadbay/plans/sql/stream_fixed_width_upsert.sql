SELECT account_no, plan_code, pay_method, bill_cycle, balance, next_due, status_code, file_id,
    count(*) OVER (PARTITION BY account_no) AS line_count
FROM billing_records
WHERE account_no <> ''
QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY arrival_no DESC, line_no DESC) = 1
