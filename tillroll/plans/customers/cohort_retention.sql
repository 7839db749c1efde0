WITH members AS (
    SELECT customer_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM purchase_lines
    GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM purchase_lines JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
