SELECT stock_code, row_number() OVER ranked AS position, CAST(earned AS DOUBLE) AS revenue,
       CAST(sum(earned) OVER ranked AS DOUBLE) / nullif(sum(earned) OVER (), 0) AS cumulative_share,
       CASE WHEN sum(earned) OVER ranked - earned < 0.80 * sum(earned) OVER () THEN 'A'
            WHEN sum(earned) OVER ranked - earned < 0.95 * sum(earned) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT stock_code, CAST(sum(amount) AS DECIMAL(28, 4)) AS earned
    FROM sale_lines
    WHERE stock_code <> '' AND quantity > 0 AND unit_price > 0 AND amount IS NOT NULL
    GROUP BY stock_code
)
WINDOW ranked AS (ORDER BY earned DESC, stock_code)
