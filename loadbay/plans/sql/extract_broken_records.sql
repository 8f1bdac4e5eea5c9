WITH neighbours AS (
    SELECT file_id, line_no, line_text, column_count,
        lead(line_no) OVER in_order AS next_line_no,
        lead(line_text) OVER in_order AS next_text
    FROM extract_lines
    JOIN (SELECT * FROM headers WHERE verdict = 'accepted') USING (file_id)
    WHERE NOT regexp_full_match(line_text, '[\x00-\x20]*')
    WINDOW in_order AS (PARTITION BY file_id ORDER BY line_no)
), tokens AS (
    SELECT *, line_text || chr(10) || next_text AS record_text,
        [
            regexp_extract_all(',' || text, '(?s),[\x00-\x20]*((?:"(?:[^"\\]|\\.)*"?)?[^,]*)', 1)
            FOR text IN [line_text, line_text || chr(10) || next_text]
        ] AS fields
    FROM neighbours
    SEMI JOIN text_records USING (file_id, line_no)
)
SELECT file_id, line_no, next_line_no, (column_count - len(fields[1]))::INT AS lost_fields, record_text
FROM tokens
WHERE len(fields[2]) = column_count
    AND [regexp_full_match(part[-1], '(?s)"(?:[^"\\]|\\.)*\\?') FOR part IN fields] = [true, false]
