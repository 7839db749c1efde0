SELECT customer_id, count(*) AS purchase_count
FROM invoice_lines
WHERE customer_id <> ''
GROUP BY customer_id
