SELECT count(*) AS total_lines,
       count(*) FILTER (coalesce(customer_id, '') = '') AS anonymous_lines,
       (20000 * anonymous_lines + total_lines) // nullif(2 * total_lines, 0) / 100 AS anonymous_pct
FROM invoice_lines
