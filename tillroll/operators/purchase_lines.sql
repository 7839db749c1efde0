-- The dated sales to known customers.
SELECT * FROM sale_lines WHERE units > 0 AND customer_id <> '' AND sold_at IS NOT NULL
