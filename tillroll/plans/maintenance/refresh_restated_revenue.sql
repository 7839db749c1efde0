WITH versions AS (
    SELECT country, invoice_date, quantity * unit_price AS amount, true AS was_there,
           NOT EXISTS (FROM restated_lines AS r WHERE r.invoice_no = l.invoice_no) AS is_there
    FROM invoice_lines AS l
    UNION ALL
    SELECT country, invoice_date, quantity * unit_price, false, true FROM applying_lines
)
SELECT country,
       CAST(date_trunc('month', try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS DATE)
           AS month_start,
       count(*) FILTER (NOT is_there) AS removed_lines,
       count(*) FILTER (NOT was_there) AS added_lines,
       round(coalesce(sum(amount) FILTER (was_there), 0), 4) AS revenue_before,
       round(coalesce(sum(amount) FILTER (is_there), 0), 4) AS revenue_after
FROM versions
WHERE country <> '' AND isfinite(amount) AND month_start IS NOT NULL
  AND regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
GROUP BY country, month_start
HAVING removed_lines + added_lines > 0
