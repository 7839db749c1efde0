SELECT file_id, line_no, invoice_no, stock_code, fields[3] AS description,
       fields[4] AS quantity_text, invoice_date, fields[6] AS price_text, customer_id, country
FROM csv_lines
WHERE is_record
