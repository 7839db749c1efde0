SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY sum(units) DESC, description) AS rank,
       description, CAST(sum(units) AS BIGINT) AS units_sold
FROM (
    SELECT sale_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, description, units
    FROM sale_lines
    WHERE units > 0 AND description <> '' AND sold_at IS NOT NULL
)
GROUP BY window_start, description
QUALIFY rank <= 5
