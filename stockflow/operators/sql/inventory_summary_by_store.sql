-- Inventory summary of every store.
WITH agg AS (
  SELECT i.store_id, count(DISTINCT i.product_id) AS total_products,
         sum(i.quantity_on_hand * p.unit_price) AS total_value,
         count(*) FILTER (WHERE i.quantity_on_hand > 0 AND i.quantity_on_hand <= p.reorder_level) AS low_count,
         count(*) FILTER (WHERE i.quantity_on_hand > 0 AND i.quantity_on_hand * 2 <= p.reorder_level) AS critical_count,
         count(*) FILTER (WHERE i.quantity_on_hand = 0) AS out_count
  FROM inventory i JOIN products p ON p.product_id = i.product_id GROUP BY i.store_id)
SELECT s.store_id,
       CAST(coalesce(total_products, 0) AS BIGINT) AS total_products,
       CAST(coalesce(total_value, 0) AS DECIMAL(38,2)) AS total_value,
       CAST(coalesce(low_count, 0) AS BIGINT) AS low_count,
       CAST(coalesce(critical_count, 0) AS BIGINT) AS critical_count,
       CAST(coalesce(out_count, 0) AS BIGINT) AS out_count
FROM stores s LEFT JOIN agg ON agg.store_id = s.store_id
