SELECT file_id, line_no, customer_id FROM csv_lines WHERE is_record AND customer_id <> ''
