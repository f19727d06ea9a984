-- Shelf stock after posting checkouts: merged quantities subtracted at the sale store.
WITH s AS (SELECT DISTINCT ON (seq) seq, customer_id, coalesce(store_id, 1) AS store_id, cart
           FROM requests WHERE kind = 'sale'),
l AS (SELECT s.seq, x.product_id, x.quantity
      FROM s, unnest(s.cart) AS u(x)
      WHERE x.product_id IS NOT NULL AND x.quantity IS NOT NULL AND x.unit_price IS NOT NULL AND x.quantity >= 1),
t AS (SELECT seq, bool_or(product_id NOT IN (SELECT product_id FROM products)) AS bad_product FROM l GROUP BY seq),
ok AS (SELECT s.seq, s.store_id FROM s JOIN t ON t.seq = s.seq
       WHERE NOT t.bad_product
         AND (s.customer_id IS NULL OR s.customer_id IN (SELECT customer_id FROM customers))
         AND s.store_id IN (SELECT store_id FROM stores)),
sold AS (SELECT l.product_id, ok.store_id, sum(l.quantity) AS q FROM l JOIN ok ON ok.seq = l.seq
         GROUP BY l.product_id, ok.store_id)
SELECT i.inventory_id, i.product_id, i.store_id,
       CAST(i.quantity_on_hand - coalesce(sold.q, 0) AS INTEGER) AS quantity_on_hand,
       i.quantity_stored, i.last_updated
FROM inventory i LEFT JOIN sold ON sold.product_id = i.product_id AND sold.store_id = i.store_id
