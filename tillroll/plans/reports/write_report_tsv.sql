SELECT row_number() OVER (ORDER BY sum(units) DESC, description) AS position,
       regexp_replace(description, '[\t\r\n]', ' ', 'g') || chr(9) || sum(units) AS line_text
FROM invoice_lines
WHERE units > 0 AND description <> ''
GROUP BY description
