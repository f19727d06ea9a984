-- Every inventory row with names, quantities and the three-level reorder status.
SELECT i.inventory_id, i.product_id, p.product_name, c.category_name, i.store_id, s.store_name,
       CAST(coalesce(i.quantity_on_hand, 0) AS INTEGER) AS quantity_on_hand,
       CAST(coalesce(i.quantity_stored, 0) AS INTEGER) AS quantity_stored,
       CAST(coalesce(i.quantity_on_hand, 0) AS BIGINT) + coalesce(i.quantity_stored, 0) AS total_quantity,
       p.reorder_level,
       CASE WHEN coalesce(i.quantity_on_hand, 0) <= p.reorder_level THEN 'Critical'
            WHEN coalesce(i.quantity_on_hand, 0) * 2 <= p.reorder_level * 3 THEN 'Low'
            ELSE 'OK' END AS stock_status
FROM inventory i
JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
LEFT JOIN stores s ON s.store_id = i.store_id
