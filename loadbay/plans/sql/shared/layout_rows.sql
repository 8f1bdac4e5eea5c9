SELECT *,
    row_number() OVER (PARTITION BY layout_path ORDER BY field_start NULLS FIRST, line_no)::INT AS column_no,
    coalesce(field_start >= 1 AND field_end >= field_start, false) AS placed
FROM (
    SELECT layout_path, line_no, field_name,
        try_cast(regexp_extract(start_pos, '^ *([0-9]{1,9}) *$', 1) AS INT) AS field_start,
        try_cast(regexp_extract(end_pos, '^ *([0-9]{1,9}) *$', 1) AS INT) AS field_end
    FROM layout_fields
)
