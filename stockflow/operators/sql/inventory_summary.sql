-- One-row inventory summary with no filters.
SELECT CAST(count(DISTINCT p.product_id) AS BIGINT) AS total_products,
       CAST(coalesce(sum(i.quantity_on_hand * p.unit_price), 0) AS DECIMAL(38,2)) AS total_value,
       CAST(count(*) FILTER (WHERE i.quantity_on_hand > 0 AND i.quantity_on_hand <= p.reorder_level) AS BIGINT) AS low_count,
       CAST(count(*) FILTER (WHERE i.quantity_on_hand > 0 AND i.quantity_on_hand * 2 <= p.reorder_level) AS BIGINT) AS critical_count,
       CAST(count(*) FILTER (WHERE i.quantity_on_hand = 0) AS BIGINT) AS out_count
FROM products p LEFT JOIN inventory i ON i.product_id = p.product_id
