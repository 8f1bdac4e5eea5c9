SELECT table_name, complete, candidate_count, arrival_no, file_id, line_no, field_names,
    [trim(line_text[span.first : span.last], ' ') FOR span IN spans] AS field_values,
    map(field_names, field_values) AS field
FROM candidates
JOIN usable_layouts USING (layout_path)
JOIN fixed_lines USING (file_id)
WHERE job_kind = 'fixed_width'
