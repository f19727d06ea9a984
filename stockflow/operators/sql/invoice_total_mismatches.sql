-- Invoices whose header disagrees with their lines or whose lines are inconsistent.
WITH l AS (
  SELECT i.invoice_id, i.invoice_type, i.total_amount,
         CAST(coalesce((SELECT sum(coalesce(x.subtotal, 0)) FROM unnest(i.lines) AS u(x)), 0) AS DECIMAL(28,2)) AS lines_total,
         CAST(len(i.lines) AS INTEGER) AS line_count,
         CAST((SELECT count(*) FROM unnest(i.lines) AS u(x)
               WHERE x.subtotal IS NULL OR x.quantity IS NULL OR x.unit_price IS NULL
                  OR x.subtotal <> x.quantity * x.unit_price) AS INTEGER) AS bad_lines
  FROM invoices i)
SELECT invoice_id, invoice_type, total_amount, lines_total, line_count, bad_lines,
       CAST(total_amount - lines_total AS DECIMAL(29,2)) AS difference
FROM l WHERE total_amount <> lines_total OR bad_lines > 0
