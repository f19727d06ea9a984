-- Stock at the lowest-numbered store for each product named by a transfer request.
WITH k AS (SELECT DISTINCT product_id FROM requests WHERE kind = 'transfer' AND product_id IS NOT NULL),
ranked AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.product_id ORDER BY i.store_id, i.inventory_id) AS rn
  FROM inventory i WHERE i.product_id IN (SELECT product_id FROM k))
SELECT k.product_id, r.store_id,
       CAST(coalesce(r.quantity_on_hand, 0) AS INTEGER) AS quantity_on_hand,
       CAST(coalesce(r.quantity_stored, 0) AS INTEGER) AS quantity_stored,
       CASE WHEN r.inventory_id IS NULL THEN 'No inventory found' ELSE s.store_name END AS store_name
FROM k LEFT JOIN ranked r ON r.product_id = k.product_id AND r.rn = 1
LEFT JOIN stores s ON s.store_id = r.store_id
