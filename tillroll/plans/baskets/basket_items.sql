-- The products in each basket, with the number of baskets that hold each product.
SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
FROM invoice_lines
WHERE units > 0 AND invoice_no <> '' AND stock_code <> ''
GROUP BY invoice_no, stock_code
