WITH e AS (SELECT store_id, count(*) AS n, sum(remaining_quantity) AS u FROM batches
  WHERE status = 'Active' AND expiry_date >= TIMESTAMP '2025-01-01 00:00:00'
    AND expiry_date <= TIMESTAMP '2025-01-31 00:00:00' GROUP BY store_id)
SELECT s.store_id, CAST(coalesce(e.n, 0) AS BIGINT) AS expiring_count,
       CAST(coalesce(e.u, 0) AS BIGINT) AS expiring_units
FROM stores s LEFT JOIN e ON e.store_id = s.store_id
