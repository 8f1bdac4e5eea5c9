SELECT file_id, account_no, plan_code, pay_method, bill_cycle, balance, next_due, status_code
FROM billing_records
WHERE arrival_no = candidate_count
