SELECT description, CAST(sum(units) AS BIGINT) AS estimated_units,
       CAST(sum(sum(units)) OVER () AS BIGINT) AS total_units
FROM invoice_lines
WHERE units > 0 AND description <> ''
GROUP BY description
QUALIFY 500 * sum(units) >= total_units
