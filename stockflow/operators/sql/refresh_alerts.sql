-- New low-stock and batch-expiry alerts at 2025-01-01 00:00, skipping covered ones.
SELECT 'LowStock' AS alert_type, 'Low Stock Alert: ' || p.product_name AS title,
       'Product ' || p.product_name || ' has only ' || CAST(i.quantity_on_hand AS VARCHAR)
         || ' units left. Reorder level is ' || CAST(p.reorder_level AS VARCHAR) || '.' AS message,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at, false AS is_read,
       i.store_id, i.product_id, i.product_id AS reference_id
FROM inventory i JOIN products p ON p.product_id = i.product_id
WHERE i.quantity_on_hand <= p.reorder_level
  AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.alert_type = 'LowStock' AND NOT a.is_read
                  AND a.reference_id = i.product_id AND a.store_id = i.store_id)
UNION ALL
SELECT 'Expiry', 'Batch Expiring Soon: ' || p.product_name,
       'Batch #' || b.batch_number || ' of ' || p.product_name || ' expires on '
         || strftime(b.expiry_date, '%d/%m/%Y') || '.',
       TIMESTAMP '2025-01-01 00:00:00', false, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), b.batch_id
FROM batches b JOIN products p ON p.product_id = b.product_id
WHERE b.expiry_date > TIMESTAMP '2025-01-01 00:00:00' AND b.expiry_date <= TIMESTAMP '2025-01-31 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.alert_type = 'Expiry' AND NOT a.is_read
                  AND a.reference_id = b.batch_id)
