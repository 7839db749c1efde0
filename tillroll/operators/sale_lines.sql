-- Every typed line with its time, if the date is valid, and its amount, if that is finite.
SELECT *,
       CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS sold_at,
       CAST(sold_at AS DATE) AS sale_date,
       CAST(date_trunc('month', sold_at) AS DATE) AS month_start,
       CASE WHEN isfinite(quantity * unit_price) THEN quantity * unit_price END AS amount
FROM invoice_lines
