SELECT invoice_no,
       count(*) AS line_count,
       count(DISTINCT nullif(stock_code, '')) AS product_count,
       min(sold_at) AS invoiced_at,
       min(nullif(customer_id, '')) AS customer_id,
       min(nullif(country, '')) AS country,
       round(coalesce(sum(amount), 0), 4) AS revenue,
       coalesce(bool_or(quantity < 0), false) AS has_return,
       count(DISTINCT nullif(customer_id, '')) > 1 OR count(DISTINCT nullif(country, '')) > 1
           AS conflicting
FROM sale_lines
WHERE invoice_no <> ''
GROUP BY invoice_no
