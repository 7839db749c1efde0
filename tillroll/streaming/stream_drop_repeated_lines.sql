SELECT DISTINCT invoice_no, stock_code, description, quantity, units, invoice_date, unit_price,
       customer_id, country
FROM sale_lines
WHERE epoch_us(received_at) <= epoch_us(sold_at + INTERVAL 720 HOURS)
