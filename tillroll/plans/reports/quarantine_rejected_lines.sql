SELECT file_id, line_no, report,
       CASE WHEN is_header THEN 'header'
            WHEN NOT is_record THEN 'short'
            WHEN report = 'sales' AND quantity IS NULL THEN 'bad_quantity'
            WHEN report = 'sales' AND unit_price IS NULL THEN 'bad_price'
            WHEN report = 'sales' AND country = '' THEN 'blank_key'
            WHEN report = 'products' AND units IS NULL THEN 'bad_quantity'
            WHEN report = 'products' AND description = '' THEN 'blank_key'
            WHEN report = 'products' AND units <= 0 THEN 'not_positive'
            WHEN report = 'customers' AND customer_id = '' THEN 'blank_key'
       END AS reason
FROM (SELECT *, unnest(['sales', 'products', 'customers']) AS report FROM csv_lines)
WHERE reason IS NOT NULL
