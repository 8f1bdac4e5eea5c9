SELECT file_id,
    [
        'CLUB NAME', 'CLUB NO', 'CLUB REGION', 'GROUP', 'SUB GROUP', 'AGENT', 'CAMPAIGN', 'CAMPAIGN TYPE',
        'TRAN DATE', 'ADMIN FEE', 'PRIMARY', 'ADULT', 'DEPENDENT', 'IND PLUS', 'FAM PLUS', 'IND-PREMIER',
        'FAM PREMIER', 'RV/CYL', 'A/R', 'MEMBER #', 'SALES REGION', 'DO', 'DO NAME', 'EMPLOYEE #', 'AGENT ID',
        'JOB', 'ROLE', 'TRANS'
    ] AS wanted,
    [coalesce(lower(name), '') FOR name IN coalesce(fields, [])] AS given,
    len(given)::INT AS column_count,
    [list_position(given[1:28], lower(name)) FOR name IN wanted] AS places,
    [name FOR name IN wanted IF NOT list_contains(given[1:28], lower(name))] AS missing,
    CASE
        WHEN column_count NOT IN (28, 29) THEN 'column_count'
        WHEN len(missing) > 0 THEN 'missing_names'
        WHEN column_count = 29 AND list_contains(given[1:28], given[29]) THEN 'repeated_name'
        ELSE 'accepted'
    END AS verdict
FROM (SELECT file_id FROM landing_files UNION SELECT file_id FROM extract_lines)
LEFT JOIN (SELECT file_id, fields FROM split_lines WHERE is_header) USING (file_id)
