WITH lines AS (
  SELECT i.* EXCLUDE (lines), unnest(i.lines) AS l FROM invoices i WHERE invoice_date < TIMESTAMP '2025-01-01'
), sold AS (
  SELECT store_id, l.product_id AS product_id, sum(l.quantity) AS units FROM lines
  WHERE invoice_type = 'Sale' AND invoice_date >= TIMESTAMP '2024-12-02' GROUP BY ALL
), bought AS (
  SELECT l.product_id AS product_id, supplier_id, l.unit_price AS last_cost, invoice_date AS last_purchase FROM lines
  WHERE invoice_type = 'Purchase'
  QUALIFY row_number() OVER (PARTITION BY l.product_id ORDER BY invoice_date DESC, invoice_id DESC, l.line_no) = 1
)
SELECT v.inventory_id, v.store_id, v.product_id, v.quantity_on_hand, v.quantity_stored, p.reorder_level,
       greatest(CAST(p.reorder_level AS BIGINT) - v.quantity_on_hand - coalesce(v.quantity_stored, 0), 0) AS shortfall,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, b.supplier_id, b.last_cost, b.last_purchase
FROM inventory v JOIN products p ON p.product_id = v.product_id AND NOT p.is_deleted
LEFT JOIN sold s ON s.store_id = v.store_id AND s.product_id = v.product_id
LEFT JOIN bought b ON b.product_id = v.product_id
WHERE v.quantity_on_hand <= p.reorder_level
