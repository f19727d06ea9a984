-- Every product with each inventory row, or zeros, under the reorder status.
SELECT p.product_id, p.product_name, c.category_name,
       CAST(coalesce(i.quantity_on_hand, 0) AS INTEGER) AS quantity_on_hand,
       CAST(coalesce(i.quantity_stored, 0) AS INTEGER) AS quantity_stored,
       p.reorder_level,
       CASE WHEN coalesce(i.quantity_on_hand, 0) <= p.reorder_level THEN 'Critical'
            WHEN coalesce(i.quantity_on_hand, 0) * 2 <= p.reorder_level * 3 THEN 'Low'
            ELSE 'OK' END AS stock_status
FROM products p
LEFT JOIN inventory i ON i.product_id = p.product_id
JOIN categories c ON c.category_id = p.category_id
