SELECT invoice_no, stock_code, description, quantity, units, invoice_date, unit_price,
       customer_id, country
FROM csv_lines
WHERE is_record
