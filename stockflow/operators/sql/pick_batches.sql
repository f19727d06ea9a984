-- FEFO batch per valid transfer request, no drawdown between requests.
WITH t AS (SELECT DISTINCT seq, product_id, quantity FROM requests
           WHERE kind = 'transfer' AND product_id IS NOT NULL AND quantity >= 1),
prim AS (SELECT product_id, store_id FROM (
           SELECT product_id, store_id, row_number() OVER (PARTITION BY product_id ORDER BY store_id, inventory_id) AS rn
           FROM inventory) WHERE rn = 1),
req AS (SELECT t.seq, t.product_id, prim.store_id, t.quantity FROM t LEFT JOIN prim ON prim.product_id = t.product_id),
cand AS (
  SELECT req.seq, b.batch_id,
         row_number() OVER (PARTITION BY req.seq ORDER BY b.expiry_date NULLS FIRST, b.batch_id) AS rn
  FROM req JOIN batches b ON b.product_id = req.product_id AND b.store_id = req.store_id
   AND b.status = 'Active' AND b.remaining_quantity >= req.quantity)
SELECT req.seq, req.product_id, req.store_id, req.quantity, cand.batch_id
FROM req LEFT JOIN cand ON cand.seq = req.seq AND cand.rn = 1
