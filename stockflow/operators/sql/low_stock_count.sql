-- Inventory rows at or below their product's reorder level, all stores.
SELECT CAST(count(*) AS BIGINT) AS low_stock_count
FROM inventory i JOIN products p ON p.product_id = i.product_id
WHERE i.quantity_on_hand <= p.reorder_level
