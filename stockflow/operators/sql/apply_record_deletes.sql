-- Outcome of each inventory or ledger delete request.
WITH r AS (SELECT DISTINCT seq, kind, target_id FROM requests WHERE kind IN ('inventory_delete', 'ledger_delete')),
c AS (
  SELECT r.*,
         CASE WHEN kind = 'inventory_delete' AND (target_id IS NULL OR target_id <= 0) THEN 'bad id'
              WHEN target_id IS NULL THEN 'not found'
              WHEN kind = 'inventory_delete' AND target_id NOT IN (SELECT inventory_id FROM inventory) THEN 'not found'
              WHEN kind = 'ledger_delete' AND target_id NOT IN (SELECT transaction_id FROM inventory_transactions) THEN 'not found'
         END AS pre
  FROM r),
f AS (SELECT kind, target_id, min(seq) AS first_seq FROM c WHERE pre IS NULL GROUP BY kind, target_id),
o AS (SELECT c.seq, c.kind, c.target_id,
             coalesce(pre, CASE WHEN c.seq <> f.first_seq THEN 'not found' END) AS reason
      FROM c LEFT JOIN f ON f.kind = c.kind AND f.target_id = c.target_id)
SELECT seq, kind, target_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM o
