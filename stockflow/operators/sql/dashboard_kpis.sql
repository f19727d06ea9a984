-- One-row chain dashboard at 2024-12-31 12:00.
SELECT (SELECT CAST(count(*) FILTER (WHERE NOT is_deleted) AS BIGINT) FROM products) AS live_products,
       (SELECT CAST(count(*) AS BIGINT) FROM inventory i JOIN products p ON p.product_id = i.product_id
         WHERE i.quantity_on_hand <= p.reorder_level) AS low_stock_count,
       (SELECT CAST(count(*) AS BIGINT) FROM invoices WHERE invoice_type = 'Sale'
         AND invoice_date >= TIMESTAMP '2024-12-31 00:00:00' AND invoice_date < TIMESTAMP '2025-01-01 00:00:00') AS sale_count,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) FROM invoices WHERE invoice_type = 'Sale'
         AND invoice_date >= TIMESTAMP '2024-12-31 00:00:00' AND invoice_date < TIMESTAMP '2025-01-01 00:00:00') AS revenue,
       (SELECT CAST(count(*) FILTER (WHERE is_active) AS BIGINT) FROM customers) AS active_customers
