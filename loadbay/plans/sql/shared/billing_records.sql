SELECT complete, candidate_count, arrival_no, file_id, line_no, field_names, field_values,
    field['account_no'] AS account_no, field['plan_code'] AS plan_code, field['pay_method'] AS pay_method,
    field['bill_cycle'] AS bill_cycle, field['balance'] AS balance, field['next_due'] AS next_due,
    field['status_code'] AS status_code
FROM cut_records
WHERE table_name = 'member_billing'
