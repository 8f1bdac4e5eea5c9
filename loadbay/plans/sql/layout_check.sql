SELECT layout_path, line_no, field_name, field_start, field_end, column_no,
    if(
        placed,
        field_start - 1 - (
            SELECT coalesce(max(field_end), 0) FROM layout_rows o
            WHERE o.layout_path = r.layout_path AND o.placed AND o.column_no < r.column_no
        ),
        NULL
    ) AS gap_before,
    CASE
        WHEN field_start IS NULL OR field_end IS NULL THEN 'bad_position'
        WHEN NOT placed THEN 'bad_range'
        WHEN coalesce(field_name, '') = '' THEN 'no_name'
        WHEN count(*) OVER (PARTITION BY layout_path, lower(field_name)) > 1 THEN 'repeated_name'
    END AS problem
FROM layout_rows r
UNION ALL BY NAME
SELECT DISTINCT layout_path, 'empty_layout' AS problem
FROM load_jobs
WHERE layout_path <> '' AND layout_path NOT IN (SELECT layout_path FROM layout_fields)
