SELECT c.table_name, file_id, object_key, modified_at,
    coalesce(bool_or(e.file_name = c.file_name), false) AS name_seen,
    coalesce(bool_or(e.content_tag = c.content_tag), false) AS content_seen
FROM candidates c
LEFT JOIN entries e ON e.table_name = c.table_name
GROUP BY ALL
HAVING NOT coalesce(bool_or(e.file_name = c.file_name AND e.content_tag = c.content_tag), false)
