-- Per-store low-stock rows and the day's sales at 2024-12-31 12:00.
WITH low AS (
  SELECT i.store_id, count(*) AS n FROM inventory i JOIN products p ON p.product_id = i.product_id
  WHERE i.quantity_on_hand <= p.reorder_level GROUP BY i.store_id),
sales AS (
  SELECT store_id, count(*) AS n, sum(total_amount) AS revenue FROM invoices
  WHERE invoice_type = 'Sale' AND invoice_date >= TIMESTAMP '2024-12-31 00:00:00'
    AND invoice_date < TIMESTAMP '2025-01-01 00:00:00' GROUP BY store_id)
SELECT s.store_id, s.store_name,
       CAST(coalesce(low.n, 0) AS BIGINT) AS low_stock_count,
       CAST(coalesce(sales.n, 0) AS BIGINT) AS sale_count,
       CAST(coalesce(sales.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM stores s LEFT JOIN low ON low.store_id = s.store_id LEFT JOIN sales ON sales.store_id = s.store_id
