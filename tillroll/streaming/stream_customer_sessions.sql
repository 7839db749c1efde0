WITH marked AS (
    SELECT customer_id, sold_at, units,
           sold_at - lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at)
               > INTERVAL 30 MINUTES AS opens
    FROM sale_lines
    WHERE customer_id <> '' AND sold_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sold_at) AS session_no
    FROM marked
)
SELECT customer_id, min(sold_at) AS session_start, max(sold_at) AS session_end,
       count(*) AS line_count,
       CAST(coalesce(sum(units) FILTER (units > 0), 0) AS BIGINT) AS units_sold
FROM numbered
GROUP BY customer_id, session_no
