SELECT file_id, line_no, fields[4] AS quantity_text, units FROM csv_lines WHERE is_record
