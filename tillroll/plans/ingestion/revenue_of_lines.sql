SELECT file_id, line_no, quantity, unit_price, quantity * unit_price AS revenue
FROM csv_lines
WHERE is_record AND revenue IS NOT NULL
