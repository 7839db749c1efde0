WITH sales AS (
    SELECT *,
           nullif(regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS name,
           count(name) OVER (PARTITION BY stock_code, name) AS name_lines
    FROM sale_lines
    WHERE units > 0 AND stock_code <> ''
)
SELECT stock_code,
       first(name ORDER BY name_lines DESC, name) AS description,
       count(DISTINCT name) AS name_count,
       median(unit_price) FILTER (unit_price > 0 AND isfinite(unit_price)) AS median_price,
       min(sale_date) AS first_sold,
       max(sale_date) AS last_sold,
       CAST(sum(units) AS BIGINT) AS units_sold
FROM sales
GROUP BY stock_code
