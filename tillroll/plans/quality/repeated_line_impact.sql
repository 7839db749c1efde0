SELECT country,
       count(*) AS line_count,
       count(*) FILTER (copy_no > 1) AS surplus_lines,
       round(sum(amount), 4) AS revenue,
       round(coalesce(sum(amount) FILTER (copy_no > 1), 0), 4) AS surplus_revenue,
       round(sum(amount) FILTER (copy_no = 1), 4) AS distinct_revenue
FROM (
    SELECT country, amount,
           row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, units,
                                           invoice_date, unit_price, customer_id, country)
               AS copy_no
    FROM sale_lines
    WHERE country <> '' AND amount IS NOT NULL
)
GROUP BY country
