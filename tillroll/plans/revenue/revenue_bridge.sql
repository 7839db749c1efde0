WITH counted AS (
    SELECT * FROM sale_lines WHERE sold_at IS NOT NULL AND amount IS NOT NULL
), months AS (
    SELECT month_start, sum(amount) AS net, coalesce(sum(amount) FILTER (quantity < 0), 0) AS back
    FROM counted
    GROUP BY month_start
), sales AS (
    SELECT coalesce(stock_code, '') AS product, month_start, sum(quantity) AS sold,
           sum(amount) / sum(quantity) AS price
    FROM counted
    WHERE quantity > 0
    GROUP BY product, month_start
), effects AS (
    SELECT month_start,
           sum((s.sold - base.sold) * base.price) AS volume,
           sum((s.price - base.price) * s.sold) AS repricing,
           sum(s.sold * s.price) FILTER (base.sold IS NULL) AS added,
           -sum(base.sold * base.price) FILTER (s.sold IS NULL) AS dropped
    FROM sales AS s
    FULL JOIN (SELECT * REPLACE (CAST(month_start + INTERVAL 1 YEAR AS DATE) AS month_start)
               FROM sales) AS base USING (product, month_start)
    GROUP BY month_start
)
SELECT m.month_start, round(base.net, 4) AS previous_revenue,
       round(coalesce(volume, 0), 4) AS volume_effect,
       round(coalesce(repricing, 0), 4) AS price_effect,
       round(coalesce(added, 0), 4) AS new_products,
       round(coalesce(dropped, 0), 4) AS dropped_products,
       round(m.back - base.back, 4) AS returns_effect,
       round(m.net, 4) AS revenue
FROM months AS m
JOIN months AS base ON base.month_start = m.month_start - INTERVAL 1 YEAR
LEFT JOIN effects ON effects.month_start = m.month_start
