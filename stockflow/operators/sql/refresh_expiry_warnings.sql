-- Expiry warnings at 2025-01-01 00:00 by user 1, skipping ones warned about in the past day.
WITH c AS (
  SELECT DISTINCT product_id, store_id,
         'Batch ' || coalesce(batch_number, 'N/A') || ' expires on ' || strftime(expiry_date, '%b %d, %Y') AS message,
         lower(coalesce(batch_number, 'N/A')) AS needle
  FROM batches
  WHERE status = 'Active' AND expiry_date >= TIMESTAMP '2025-01-01 00:00:00'
    AND expiry_date <= TIMESTAMP '2025-01-31 00:00:00')
SELECT DISTINCT product_id, store_id, message, 'Expiry Warning' AS alert_type, CAST(NULL AS VARCHAR) AS title,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at, false AS is_read, CAST(1 AS BIGINT) AS created_by_user_id
FROM c
WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.alert_type = 'Expiry Warning'
                  AND a.product_id = c.product_id AND a.store_id = c.store_id
                  AND a.created_at >= TIMESTAMP '2024-12-31 00:00:00'
                  AND contains(lower(a.message), c.needle))
