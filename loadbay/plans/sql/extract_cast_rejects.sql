SELECT origin.file_id, origin.line_no, 'transactiondate' AS column_name, origin.date_text AS raw_value, memberno
FROM typed_records WHERE origin.bad_date
UNION ALL
SELECT origin.file_id, origin.line_no, 'adminfee', origin.fee_text, memberno
FROM typed_records WHERE origin.bad_fee
