-- Live products with barcode, category name and price.
SELECT p.product_id, p.product_name, p.barcode, c.category_name, p.unit_price
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE NOT p.is_deleted
