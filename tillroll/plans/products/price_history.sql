WITH days AS (
    SELECT stock_code, sale_date, unit_price
    FROM sale_lines
    WHERE units > 0 AND stock_code <> '' AND unit_price > 0 AND isfinite(unit_price)
      AND sold_at IS NOT NULL
    GROUP BY stock_code, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, sale_date
                               ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_date)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sale_date) AS run
    FROM days
)
SELECT stock_code, min(sale_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs
GROUP BY stock_code, unit_price, run
