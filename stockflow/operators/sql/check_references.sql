SELECT 'products.category_id' AS reference, 'categories' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT category_id FROM categories)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT category_id FROM categories)) AS orphan_keys
FROM (SELECT category_id AS k FROM products)
UNION ALL
SELECT 'inventory.product_id' AS reference, 'products' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_keys
FROM (SELECT product_id AS k FROM inventory)
UNION ALL
SELECT 'batches.product_id' AS reference, 'products' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_keys
FROM (SELECT product_id AS k FROM batches)
UNION ALL
SELECT 'inventory_transactions.product_id' AS reference, 'products' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_keys
FROM (SELECT product_id AS k FROM inventory_transactions)
UNION ALL
SELECT 'invoices.lines.product_id' AS reference, 'products' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT product_id FROM products)) AS orphan_keys
FROM (SELECT l.product_id AS k FROM (SELECT unnest(lines) AS l FROM invoices))
UNION ALL
SELECT 'inventory.store_id' AS reference, 'stores' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_keys
FROM (SELECT store_id AS k FROM inventory)
UNION ALL
SELECT 'batches.store_id' AS reference, 'stores' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_keys
FROM (SELECT store_id AS k FROM batches)
UNION ALL
SELECT 'invoices.store_id' AS reference, 'stores' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_keys
FROM (SELECT store_id AS k FROM invoices)
UNION ALL
SELECT 'staff.store_id' AS reference, 'stores' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT store_id FROM stores)) AS orphan_keys
FROM (SELECT store_id AS k FROM staff)
UNION ALL
SELECT 'invoices.customer_id' AS reference, 'customers' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT customer_id FROM customers)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT customer_id FROM customers)) AS orphan_keys
FROM (SELECT customer_id AS k FROM invoices)
UNION ALL
SELECT 'invoices.supplier_id' AS reference, 'suppliers' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT supplier_id FROM suppliers)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT supplier_id FROM suppliers)) AS orphan_keys
FROM (SELECT supplier_id AS k FROM invoices)
UNION ALL
SELECT 'invoices.user_id' AS reference, 'staff' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT user_id FROM staff)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT user_id FROM staff)) AS orphan_keys
FROM (SELECT user_id AS k FROM invoices)
UNION ALL
SELECT 'inventory_transactions.created_by_id' AS reference, 'staff' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT user_id FROM staff)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT user_id FROM staff)) AS orphan_keys
FROM (SELECT created_by_id AS k FROM inventory_transactions)
UNION ALL
SELECT 'batches.supplier_invoice_id' AS reference, 'invoices' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT invoice_id FROM invoices)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT invoice_id FROM invoices)) AS orphan_keys
FROM (SELECT supplier_invoice_id AS k FROM batches)
UNION ALL
SELECT 'inventory_transactions.batch_id' AS reference, 'batches' AS target, count(k) AS checked_rows,
       count(k) FILTER (k NOT IN (SELECT batch_id FROM batches)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT batch_id FROM batches)) AS orphan_keys
FROM (SELECT batch_id AS k FROM inventory_transactions)
