SELECT file_id, line_no, CAST(len(fields) AS INTEGER) AS field_count FROM csv_lines WHERE is_record
