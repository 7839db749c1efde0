SELECT country, month_start,
       row_number() OVER (PARTITION BY country, month_start ORDER BY sum(units) DESC, description)
           AS rank,
       description,
       CAST(sum(units) AS BIGINT) AS units_sold,
       sum(units) / sum(sum(units)) OVER (PARTITION BY country, month_start) AS unit_share
FROM sale_lines
WHERE units > 0 AND country <> '' AND description <> '' AND sold_at IS NOT NULL
GROUP BY country, month_start, description
QUALIFY rank <= 5
