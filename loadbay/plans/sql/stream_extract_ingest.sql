SELECT origin.file_id, origin.line_no, * EXCLUDE (origin)
FROM typed_records
WHERE origin.file_id IN (SELECT file_id FROM candidates WHERE job_kind = 'monthly_extract')
