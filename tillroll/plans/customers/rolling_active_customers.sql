WITH visits AS (
    SELECT customer_id, sale_date, min(sale_date) OVER (PARTITION BY customer_id) AS first_day
    FROM sale_lines
    WHERE customer_id <> '' AND sold_at IS NOT NULL
    GROUP BY customer_id, sale_date
)
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (first_day = activity_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (sale_date = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (sale_date > activity_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT sale_date AS activity_date FROM visits)
JOIN visits ON sale_date BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
