WITH months AS (
    SELECT country, month_start, round(sum(amount), 4) AS revenue
    FROM sale_lines
    WHERE country <> '' AND sold_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY country, month_start
)
SELECT m.country, m.month_start, m.revenue,
       round(sum(m.revenue) OVER (PARTITION BY m.country, year(m.month_start)
                                  ORDER BY m.month_start), 4) AS year_to_date,
       (m.revenue - last_month.revenue) / last_month.revenue AS month_growth,
       (m.revenue - last_year.revenue) / last_year.revenue AS year_growth
FROM months AS m
LEFT JOIN months AS last_month
       ON last_month.country = m.country AND last_month.revenue > 0
      AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
       ON last_year.country = m.country AND last_year.revenue > 0
      AND last_year.month_start = m.month_start - INTERVAL 1 YEAR
