SELECT file_id, line_no, fields[4] AS quantity_text, fields[6] AS price_text, quantity, unit_price
FROM csv_lines
WHERE is_record
