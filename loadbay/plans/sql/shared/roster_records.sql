SELECT complete, line_no,
    field['member_no'] AS member_no, field['club_no'] AS club_no, field['last_name'] AS last_name,
    field['first_name'] AS first_name, field['street'] AS street, field['town'] AS town,
    field['postal_code'] AS postal_code, field['join_date'] AS join_date, field['expiry_date'] AS expiry_date,
    field['expiry_month'] AS expiry_month, field['status_code'] AS status_code, field['plan_code'] AS plan_code,
    field['annual_dues'] AS annual_dues, field['prior_member_no'] AS prior_member_no, field['remark'] AS remark
FROM cut_records
WHERE table_name = 'member_roster' AND candidate_count = 1
