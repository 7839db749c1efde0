WITH moves AS (
    SELECT *, row_number() OVER () AS line
    FROM sale_lines
    WHERE customer_id <> '' AND stock_code <> '' AND sold_at IS NOT NULL
)
SELECT r.customer_id, r.stock_code, r.units, r.sold_at AS returned_at,
       r.invoice_no AS return_invoice_no, r.unit_price AS refund_price,
       p.sold_at AS purchased_at, p.invoice_no AS purchase_invoice_no,
       p.unit_price AS purchase_price
FROM moves AS r
LEFT JOIN moves AS p
       ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code
      AND p.units > 0 AND p.sold_at <= r.sold_at
WHERE r.units < 0
QUALIFY row_number() OVER (
    PARTITION BY r.line
    ORDER BY p.sold_at DESC, p.invoice_no DESC NULLS LAST, p.unit_price DESC NULLS LAST) = 1
