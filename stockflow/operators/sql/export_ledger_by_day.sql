SELECT *, CAST(created_at AS DATE) AS created_date FROM inventory_transactions
