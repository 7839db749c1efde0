SELECT file_id, line_no, quantity, unit_price
FROM csv_lines
WHERE is_record AND quantity IS NOT NULL AND unit_price IS NOT NULL
