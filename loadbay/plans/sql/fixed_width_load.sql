SELECT * EXCLUDE (complete, line_no) FROM roster_records WHERE complete
