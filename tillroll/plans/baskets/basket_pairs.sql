-- The pairs of products that share at least five baskets.
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS shared_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b
FROM basket_items AS a
JOIN basket_items AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY ALL
HAVING count(*) >= 5
