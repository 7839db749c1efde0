SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
           AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER () AS INTEGER)
           AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (
    SELECT customer_id,
           CAST(max(max(sale_date)) OVER () - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT nullif(invoice_no, '')) AS invoice_count,
           round(coalesce(sum(amount), 0), 4) AS spend
    FROM purchase_lines
    GROUP BY customer_id
)
