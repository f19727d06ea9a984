-- Ledger rows with names, repeated once per inventory row of the product.
SELECT t.transaction_id, t.created_at, t.transaction_type, t.product_id, p.product_name,
       b.batch_number, t.quantity, t.reference_id, u.user_name, s.store_name, t.notes
FROM inventory_transactions t
LEFT JOIN products p ON p.product_id = t.product_id
LEFT JOIN batches b ON b.batch_id = t.batch_id
LEFT JOIN staff u ON u.user_id = t.created_by_id
LEFT JOIN inventory i ON i.product_id = t.product_id
LEFT JOIN stores s ON s.store_id = i.store_id
