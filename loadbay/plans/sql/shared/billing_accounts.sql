SELECT *
FROM billing_records
WHERE account_no <> ''
QUALIFY row_number() OVER (PARTITION BY file_id, account_no ORDER BY line_no DESC) = 1
