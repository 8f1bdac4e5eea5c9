SELECT * EXCLUDE (line_text, field_count, column_count, spare) FROM text_records
