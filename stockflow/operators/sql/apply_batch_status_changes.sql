-- Final batch statuses after expire / deplete requests.
WITH r AS (SELECT DISTINCT seq, kind, target_id FROM requests WHERE kind IN ('batch_expire', 'batch_deplete')),
ok AS (
  SELECT r.* FROM r JOIN batches b ON b.batch_id = r.target_id
  WHERE r.kind = 'batch_expire' OR b.remaining_quantity = 0),
last AS (SELECT target_id, arg_max(kind, seq) AS kind FROM ok GROUP BY target_id)
SELECT b.batch_id,
       CASE WHEN last.kind = 'batch_expire' THEN 'Expired' WHEN last.kind IS NOT NULL THEN 'Depleted' ELSE b.status END AS status,
       b.remaining_quantity, last.kind IS NOT NULL AS changed
FROM batches b LEFT JOIN last ON last.target_id = b.batch_id
