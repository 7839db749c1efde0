SELECT description, CAST(sum(units) AS BIGINT) AS units_sold
FROM invoice_lines
WHERE units > 0 AND description <> ''
GROUP BY description
