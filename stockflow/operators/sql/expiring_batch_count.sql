SELECT CAST(count(*) AS BIGINT) AS expiring_count FROM batches
WHERE status = 'Active' AND expiry_date >= TIMESTAMP '2025-01-01 00:00:00'
  AND expiry_date <= TIMESTAMP '2025-01-31 00:00:00'
