-- Units, value and low rows per category name, keeping stocked categories.
SELECT c.category_name,
       CAST(count(DISTINCT p.product_id) AS BIGINT) AS product_count,
       CAST(sum(coalesce(i.quantity_on_hand, 0)) AS BIGINT) AS total_quantity,
       CAST(sum(coalesce(i.quantity_on_hand, 0) * p.unit_price) AS DECIMAL(38,2)) AS total_value,
       CAST(count(*) FILTER (WHERE p.product_id IS NOT NULL AND coalesce(i.quantity_on_hand, 0) <= p.reorder_level) AS BIGINT) AS low_count
FROM categories c
LEFT JOIN products p ON p.category_id = c.category_id
LEFT JOIN inventory i ON i.product_id = p.product_id
GROUP BY c.category_name
HAVING sum(coalesce(i.quantity_on_hand, 0)) > 0
