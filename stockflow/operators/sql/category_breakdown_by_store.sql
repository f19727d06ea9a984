-- Category breakdown per store.
SELECT i.store_id, c.category_name,
       CAST(count(DISTINCT p.product_id) AS BIGINT) AS product_count,
       CAST(sum(coalesce(i.quantity_on_hand, 0)) AS BIGINT) AS total_quantity,
       CAST(sum(coalesce(i.quantity_on_hand, 0) * p.unit_price) AS DECIMAL(38,2)) AS total_value,
       CAST(count(*) FILTER (WHERE coalesce(i.quantity_on_hand, 0) <= p.reorder_level) AS BIGINT) AS low_count
FROM inventory i JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY i.store_id, c.category_name
HAVING sum(coalesce(i.quantity_on_hand, 0)) > 0
