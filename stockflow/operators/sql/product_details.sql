-- Product records for the keys named by product_update requests.
SELECT p.product_id, p.product_name, p.barcode, c.category_name, p.manufacturer,
       p.unit_cost, p.unit_price, p.reorder_level, p.is_deleted
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.product_id IN (SELECT target_id FROM requests WHERE kind = 'product_update' AND target_id IS NOT NULL)
