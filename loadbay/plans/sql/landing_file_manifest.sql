SELECT table_name, file_id, object_key, modified_at, arrival_no,
    count(line_no) AS line_count,
    coalesce(sum(strlen(line_text)), 0)::BIGINT AS text_bytes,
    coalesce(max(length(line_text)), 0)::INT AS longest_line
FROM candidates
LEFT JOIN (
    SELECT 'fixed_width' AS job_kind, * FROM fixed_lines UNION ALL SELECT 'monthly_extract', * FROM extract_lines
) USING (job_kind, file_id)
GROUP BY ALL
