SELECT file_id, line_no, units FROM csv_lines WHERE is_record AND units > 0
