SELECT layout_path,
    list(field_name ORDER BY column_no) AS field_names,
    list({'first': field_start, 'last': field_end} ORDER BY column_no) AS spans,
    max(field_end) AS record_width
FROM layout_rows
GROUP BY layout_path
HAVING bool_and(placed) AND count(DISTINCT lower(nullif(field_name, ''))) = count(*)
