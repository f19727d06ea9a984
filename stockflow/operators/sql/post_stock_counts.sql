-- Inventory after applying the winning valid count per (product, store).
WITH r AS (SELECT DISTINCT seq, ts, product_id, store_id, quantity_on_hand, quantity_stored
           FROM requests WHERE kind = 'stock_count'),
v AS (SELECT * FROM r WHERE product_id IS NOT NULL AND store_id IS NOT NULL
        AND quantity_on_hand >= 0 AND quantity_stored >= 0
        AND (product_id, store_id) IN (SELECT product_id, store_id FROM inventory)),
w AS (SELECT product_id, store_id, arg_max(quantity_on_hand, seq) AS q, arg_max(quantity_stored, seq) AS s,
             arg_max(ts, seq) AS ts FROM v GROUP BY product_id, store_id)
SELECT i.inventory_id, i.product_id, i.store_id,
       CASE WHEN w.ts IS NULL THEN i.quantity_on_hand ELSE w.q END AS quantity_on_hand,
       CASE WHEN w.ts IS NULL THEN i.quantity_stored ELSE w.s END AS quantity_stored,
       coalesce(w.ts, i.last_updated) AS last_updated, w.ts IS NOT NULL AS counted
FROM inventory i LEFT JOIN w ON w.product_id = i.product_id AND w.store_id = i.store_id
