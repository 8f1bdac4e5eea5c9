WITH files AS (
    SELECT * FROM candidates JOIN usable_layouts USING (layout_path) WHERE job_kind = 'fixed_width'
), unread AS (
    SELECT DISTINCT table_name, file_id, line_no, true AS unread
    FROM (
        SELECT table_name, file_id, line_no, layout_path,
            unnest(string_split(line_text, '')) AS letter, unnest(range(1, length(line_text) + 1)) AS place
        FROM files JOIN fixed_lines USING (file_id)
        WHERE line_text <> ''
    ) l
    ANTI JOIN layout_rows r ON r.layout_path = l.layout_path AND place BETWEEN field_start AND field_end
    WHERE letter <> ' '
)
SELECT table_name, file_id, record_width,
    count(line_text) AS line_count,
    count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
    count(*) FILTER (trim(line_text, ' ') <> '' AND length(line_text) < record_width) AS short_lines,
    count(*) FILTER (trim(line_text, ' ') <> '' AND length(line_text) = record_width) AS exact_lines,
    count(*) FILTER (trim(line_text, ' ') <> '' AND length(line_text) > record_width) AS long_lines,
    count(*) FILTER (regexp_matches(line_text, '[^\x00-\x7f]')) AS non_ascii_lines,
    count(unread.unread) AS unread_lines
FROM files
LEFT JOIN fixed_lines USING (file_id)
LEFT JOIN unread USING (table_name, file_id, line_no)
GROUP BY ALL
