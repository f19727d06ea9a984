-- Distinct (product, store) with warehouse stock.
SELECT DISTINCT p.product_id, p.product_name, c.category_name, coalesce(p.barcode, 'N/A') AS barcode,
       i.store_id, s.store_name
FROM products p JOIN inventory i ON i.product_id = p.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN stores s ON s.store_id = i.store_id
WHERE coalesce(i.quantity_stored, 0) > 0
