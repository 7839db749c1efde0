SELECT invoice_no, stock_code, quantity, unit_price,
       quantile_disc(unit_price, 0.5) OVER product AS usual_price,
       unit_price / usual_price AS price_ratio
FROM invoice_lines
WHERE stock_code <> '' AND unit_price > 0 AND isfinite(unit_price)
WINDOW product AS (PARTITION BY stock_code)
QUALIFY count(*) OVER product >= 10
    AND (unit_price > 4 * usual_price OR 4 * unit_price < usual_price)
