SELECT product_id, transaction_type, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS movement_count, CAST(sum(quantity) AS BIGINT) AS net_quantity
FROM inventory_transactions GROUP BY 1, 2, 3
