SELECT country, sale_date, revenue,
       round(sum(revenue) OVER (PARTITION BY country ORDER BY sale_date
                                RANGE INTERVAL 6 DAYS PRECEDING), 4) / 7 AS mean_7d,
       round(coalesce(sum(revenue) OVER (
           PARTITION BY country ORDER BY sale_date
           RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0), 4) / 28
           AS baseline_28d,
       CASE WHEN baseline_28d > 0 THEN revenue / baseline_28d END AS spike_ratio
FROM (
    SELECT country, sale_date, round(sum(amount), 4) AS revenue
    FROM sale_lines
    WHERE country <> '' AND sold_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY country, sale_date
)
