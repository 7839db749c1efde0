SELECT customer_id, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS median_gap,
       CAST(max(gap) AS INTEGER) AS max_gap,
       CAST((SELECT max(sale_date) FROM purchase_lines) - max(sale_date) AS INTEGER) AS silent_days,
       (SELECT max(sale_date) FROM purchase_lines) - max(sale_date) > max(gap) AS overdue
FROM (
    SELECT customer_id, sale_date,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM purchase_lines
    GROUP BY customer_id, sale_date
)
GROUP BY customer_id
HAVING count(*) >= 2
