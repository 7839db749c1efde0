SELECT r.customer_id, r.stock_code, r.sold_at AS returned_at,
       CAST(p.units AS BIGINT) AS units_returned, max(p.sold_at) AS purchased_at
FROM sale_lines AS r
JOIN purchase_lines AS p
  ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code
 AND CAST(p.units AS BIGINT) = -CAST(r.units AS BIGINT)
 AND r.sold_at BETWEEN p.sold_at AND p.sold_at + INTERVAL 24 HOURS
WHERE r.stock_code <> ''
GROUP BY ALL
