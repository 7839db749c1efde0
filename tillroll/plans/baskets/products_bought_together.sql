SELECT *, shared_baskets * (SELECT count(DISTINCT invoice_no) FROM basket_items)
          / (baskets_a * baskets_b) AS lift
FROM basket_pairs
