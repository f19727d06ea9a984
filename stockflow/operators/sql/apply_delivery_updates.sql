-- Delivery state after status requests; the highest accepted seq per delivery wins.
WITH d AS (SELECT delivery.delivery_id AS delivery_id, invoice_id, delivery.status AS status,
                  delivery.updated_at AS updated_at, delivery.actual_delivery_date AS actual_delivery_date
           FROM invoices WHERE delivery IS NOT NULL),
r AS (SELECT DISTINCT seq, ts, target_id, status FROM requests WHERE kind = 'delivery_status'),
ok AS (SELECT r.* FROM r WHERE r.status IS NOT NULL AND r.target_id IN (SELECT delivery_id FROM d)),
last AS (SELECT target_id, arg_max(status, seq) AS status, arg_max(ts, seq) AS ts FROM ok GROUP BY target_id)
SELECT d.delivery_id, d.invoice_id, coalesce(last.status, d.status) AS status,
       CASE WHEN last.target_id IS NULL THEN d.updated_at ELSE last.ts END AS updated_at,
       d.actual_delivery_date
FROM d LEFT JOIN last ON last.target_id = d.delivery_id
