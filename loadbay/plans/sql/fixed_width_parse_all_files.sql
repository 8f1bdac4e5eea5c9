SELECT table_name, file_id, line_no, field_values FROM cut_records
