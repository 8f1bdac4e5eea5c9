SELECT table_name, file_id, column_count, coalesce(array_to_string(missing, ','), '') AS missing_headers, verdict,
    if(verdict = 'accepted', places <> range(1, 29), NULL) AS reordered
FROM candidates
JOIN headers USING (file_id)
WHERE job_kind = 'monthly_extract'
