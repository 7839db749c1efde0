SELECT customer_id, count(*) AS purchase_count,
       min(sold_at) AS first_seen, max(sold_at) AS last_seen,
       first(country ORDER BY sold_at DESC, country DESC)
           FILTER (sold_at IS NOT NULL AND country <> '') AS last_country
FROM sale_lines
WHERE customer_id <> ''
GROUP BY customer_id
