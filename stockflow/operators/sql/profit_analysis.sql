WITH lines AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, unnest(lines) AS l FROM invoices WHERE invoice_type = 'Sale'
), costed AS (
  SELECT l.product_id AS product_id, month, p.category_id, l.quantity AS quantity, l.subtotal AS subtotal,
         coalesce(l.cost_at_sale, p.unit_cost) AS unit_cost
  FROM lines LEFT JOIN products p ON p.product_id = l.product_id
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL AND l.subtotal IS NOT NULL
), sums AS (
  SELECT product_id, month, category_id,
         CAST(coalesce(sum(quantity) FILTER (unit_cost IS NOT NULL), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(subtotal) FILTER (unit_cost IS NOT NULL), 0) AS DECIMAL(28, 2)) AS revenue,
         CAST(coalesce(sum(quantity * unit_cost), 0) AS DECIMAL(28, 2)) AS cost,
         count(*) FILTER (unit_cost IS NULL) AS uncosted_lines
  FROM costed GROUP BY ALL
)
SELECT product_id, month, category_id, units, revenue, cost, revenue - cost AS profit,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin, uncosted_lines
FROM sums
