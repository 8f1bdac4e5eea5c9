SELECT file_id, line_no, line_text,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    [
        nullif(
            if(
                starts_with(token, '"'),
                replace(regexp_extract(token, '^"((?:[^"\\]|\\.)*)', 1), '\"', '"'),
                regexp_replace(token, '[\x00-\x20]+$', '')
            ),
            ''
        )
        FOR token IN regexp_extract_all(',' || line_text, ',[\x00-\x20]*((?:"(?:[^"\\]|\\.)*"?)?[^,]*)', 1)
    ] AS fields
FROM extract_lines
WHERE regexp_matches(line_text, '[^\x00-\x20]')
