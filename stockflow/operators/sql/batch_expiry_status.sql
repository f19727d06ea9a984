-- Whole days to expiry (truncated toward zero) and actions at 2025-01-01.
WITH b AS (
  SELECT b.batch_id, coalesce(b.status, 'Active') AS status, b.expiry_date, b.remaining_quantity,
         CAST(trunc(epoch(b.expiry_date - TIMESTAMP '2025-01-01 00:00:00') / 86400) AS BIGINT) AS days_left
  FROM batches b
  WHERE b.product_id IN (SELECT product_id FROM products) AND b.store_id IN (SELECT store_id FROM stores))
SELECT batch_id, status, expiry_date, remaining_quantity, days_left,
       CASE WHEN days_left < 0 THEN 'expired' WHEN days_left <= 30 THEN 'expiring' ELSE 'normal' END AS expiry_state,
       (status = 'Active' AND coalesce(days_left < 0, false)) AS can_mark_expired,
       (status = 'Active' AND coalesce(remaining_quantity = 0, false)) AS can_mark_depleted
FROM b
