SELECT row_number() OVER (ORDER BY total DESC, trimmed_key) AS position,
       trimmed_key AS description, total AS units_sold
FROM csv_totals
WHERE report = 'products' AND trimmed_key <> ''
