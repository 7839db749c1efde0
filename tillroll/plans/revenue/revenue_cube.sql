SELECT coalesce(l.country, '') AS country,
       coalesce(sale_month, sale_year, 'all') AS period,
       round(coalesce(sum(amount), 0), 4) AS revenue,
       CAST(coalesce(sum(units) FILTER (units > 0), 0) AS BIGINT) AS units_sold,
       count(*) AS line_count,
       count(*) FILTER (coalesce(customer_id, '') = '') AS anonymous_lines,
       count(DISTINCT nullif(customer_id, '')) AS customer_count
FROM (
    SELECT *, strftime(sold_at, '%Y') AS sale_year, strftime(sold_at, '%Y-%m') AS sale_month
    FROM sale_lines
    WHERE country <> '' AND sold_at IS NOT NULL
) AS l
GROUP BY ROLLUP (l.country), ROLLUP (sale_year, sale_month)
HAVING count(*) > 0
