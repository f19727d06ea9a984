-- Outcome of each sale request; invoice ids continue above the largest id in seq order.
WITH s AS (SELECT DISTINCT ON (seq) seq, customer_id, coalesce(store_id, 1) AS store_id, cart
           FROM requests WHERE kind = 'sale'),
l AS (SELECT s.seq, x.line_no, x.product_id, x.quantity, x.unit_price
      FROM s, unnest(s.cart) AS u(x)
      WHERE x.product_id IS NOT NULL AND x.quantity IS NOT NULL AND x.unit_price IS NOT NULL AND x.quantity >= 1),
m AS (SELECT seq, product_id, sum(quantity) AS quantity,
             arg_min(unit_price, coalesce(line_no, 2147483647)) AS unit_price
      FROM l GROUP BY seq, product_id),
t AS (SELECT seq, count(*) AS n, sum(CAST(quantity * unit_price AS DECIMAL(18,2))) AS total,
             bool_or(product_id NOT IN (SELECT product_id FROM products)) AS bad_product
      FROM m GROUP BY seq),
c AS (
  SELECT s.seq, s.store_id, s.customer_id, t.n, t.total,
         CASE WHEN t.n IS NULL THEN 'empty cart'
              WHEN t.bad_product THEN 'unknown product'
              WHEN s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM customers)
                THEN 'unknown customer'
              WHEN s.store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown store' END AS reason
  FROM s LEFT JOIN t ON t.seq = s.seq),
a AS (
  SELECT seq, (SELECT coalesce(max(invoice_id), 0) FROM invoices) + 2 * row_number() OVER (ORDER BY seq) - 1 AS invoice_id,
         CAST(total AS DECIMAL(18,2)) AS total, CAST(round(total * 0.14, 2) AS DECIMAL(18,2)) AS tax,
         CAST(n AS INTEGER) AS n, customer_id
  FROM c WHERE reason IS NULL)
SELECT c.seq, CASE WHEN c.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, c.reason,
       a.invoice_id, 'INV-' || CAST(a.invoice_id AS VARCHAR) AS invoice_number, c.store_id, c.customer_id,
       a.n AS line_count, a.total AS total_amount, a.tax AS total_tax,
       CAST(a.total + a.tax AS DECIMAL(18,2)) AS amount_due,
       CASE WHEN a.seq IS NULL THEN NULL WHEN a.customer_id IS NULL THEN CAST(0 AS BIGINT)
            ELSE CAST(trunc(a.total / 10) AS BIGINT) END AS points
FROM c LEFT JOIN a ON a.seq = c.seq
