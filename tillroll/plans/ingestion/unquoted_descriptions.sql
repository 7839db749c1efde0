SELECT file_id, line_no, fields[3] AS description_text, description FROM csv_lines WHERE is_record
