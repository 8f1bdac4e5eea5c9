SELECT arrival_no, modified_at, t.*
FROM typed_records t
JOIN candidates c ON c.file_id = t.origin.file_id
WHERE table_name = 'trans_backlog'
