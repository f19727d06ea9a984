-- Batches with product and store names, no filters.
SELECT b.batch_id, b.batch_number, b.product_id, p.product_name, b.store_id, s.store_name,
       b.production_date, b.expiry_date, b.received_quantity, b.remaining_quantity, b.received_date,
       coalesce(b.status, 'Active') AS status
FROM batches b JOIN products p ON p.product_id = b.product_id JOIN stores s ON s.store_id = b.store_id
