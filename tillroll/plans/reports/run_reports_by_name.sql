SELECT CASE t.report WHEN 'sales' THEN 'salespercountry'
                     WHEN 'products' THEN 'mostsoldproducts'
                     ELSE 'mostactivecustomers' END AS report,
       row_number() OVER (PARTITION BY t.report ORDER BY t.total DESC, trimmed_key) AS position,
       replace(trimmed_key, chr(9), ' ') AS label,
       coalesce(revenue, CAST(t.total AS DOUBLE)) AS total
FROM csv_totals AS t
WHERE trimmed_key <> ''
