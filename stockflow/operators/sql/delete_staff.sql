-- Outcome of each staff delete request.
WITH r AS (SELECT DISTINCT seq, target_id, actor_role FROM requests WHERE kind = 'staff_delete'),
h AS (SELECT user_id FROM invoices UNION SELECT created_by_id FROM inventory_transactions),
c AS (
  SELECT r.*, r.target_id IN (SELECT user_id FROM staff) AS known, r.target_id IN (SELECT user_id FROM h) AS hist,
         coalesce(r.actor_role = 'Admin', false) AS admin
  FROM r),
f AS (SELECT target_id, min(seq) AS first_seq FROM c WHERE admin AND known AND NOT hist GROUP BY target_id),
o AS (
  SELECT c.seq, c.target_id,
         CASE WHEN NOT admin THEN 'not allowed'
              WHEN c.target_id IS NULL OR NOT coalesce(known, false) THEN 'unknown user'
              WHEN NOT hist AND c.seq <> f.first_seq THEN 'unknown user'
              WHEN hist THEN 'has history' END AS reason
  FROM c LEFT JOIN f ON f.target_id = c.target_id)
SELECT seq, target_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM o
