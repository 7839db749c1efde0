SELECT country, date_trunc('hour', sold_at) AS hour_start,
       count(*) FILTER (NOT late) AS line_count,
       round(coalesce(sum(amount) FILTER (NOT late), 0), 4) AS revenue,
       count(*) FILTER (late) AS late_lines,
       round(coalesce(sum(amount) FILTER (late), 0), 4) AS late_revenue
FROM (
    SELECT *, epoch_us(received_at) > epoch_us(sold_at + INTERVAL 72 HOURS) AS late
    FROM sale_lines
)
WHERE country <> '' AND sold_at IS NOT NULL AND amount IS NOT NULL
GROUP BY country, hour_start
