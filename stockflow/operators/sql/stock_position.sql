-- Raw quantities for the (product, store) keys of stock_count requests.
SELECT i.product_id, i.store_id, p.product_name, s.store_name, i.quantity_on_hand, i.quantity_stored
FROM inventory i
JOIN products p ON p.product_id = i.product_id
JOIN stores s ON s.store_id = i.store_id
WHERE (i.product_id, i.store_id) IN (SELECT product_id, store_id FROM requests
                                      WHERE kind = 'stock_count' AND product_id IS NOT NULL AND store_id IS NOT NULL)
