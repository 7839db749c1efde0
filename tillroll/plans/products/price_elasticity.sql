SELECT stock_code, count(*) AS line_count,
       round(regr_slope(ln(units), ln(unit_price)), 6) AS elasticity,
       round(regr_intercept(ln(units), ln(unit_price)), 6) AS intercept,
       CASE WHEN count(DISTINCT units) > 1
            THEN round(regr_r2(ln(units), ln(unit_price)), 6) END AS r_squared
FROM invoice_lines
WHERE units > 0 AND stock_code <> '' AND unit_price > 0 AND isfinite(unit_price)
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 3
