SELECT row_number() OVER (ORDER BY total DESC, key) AS position,
       key AS customer_id, total AS purchase_count
FROM csv_totals
WHERE report = 'customers'
