WITH baskets AS (
  SELECT DISTINCT invoice_id, l.product_id AS product
  FROM (SELECT invoice_id, unnest(lines) AS l FROM invoices WHERE invoice_type = 'Sale') WHERE l.product_id IS NOT NULL
), single AS (SELECT product, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS invoices_together
  FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, invoices_together, a.n AS invoices_a, b.n AS invoices_b,
       CAST(invoices_together AS DOUBLE) * (SELECT count(*) FROM invoices WHERE invoice_type = 'Sale')
       / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b
