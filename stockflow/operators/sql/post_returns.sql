-- Outcome of each return request; return ids number accepted returns in seq order,
-- above the return numbers in the ledger.
WITH r AS (SELECT DISTINCT ON (seq) seq, invoice_id, product_id, quantity, coalesce(store_id, 1) AS store_id
           FROM requests WHERE kind = 'return'),
p AS (SELECT i.invoice_id, x.product_id, arg_min(x.unit_price, x.line_no) AS price
      FROM invoices i, unnest(i.lines) AS u(x) GROUP BY i.invoice_id, x.product_id),
c AS (SELECT r.*, p.price,
             CASE WHEN r.invoice_id IS NULL OR r.product_id IS NULL OR r.quantity IS NULL OR p.price IS NULL
                  THEN 'no matching line' END AS reason
      FROM r LEFT JOIN p ON p.invoice_id = r.invoice_id AND p.product_id = r.product_id),
a AS (SELECT seq, (SELECT coalesce(max(reference_id), 0) FROM inventory_transactions WHERE transaction_type = 'Return')
                    + row_number() OVER (ORDER BY seq) AS return_id,
             CAST(price * quantity AS DECIMAL(18,2)) AS refund FROM c WHERE reason IS NULL)
SELECT c.seq, CASE WHEN c.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, c.reason,
       a.return_id, c.invoice_id, c.product_id, c.store_id, c.quantity, a.refund AS refund_amount
FROM c LEFT JOIN a ON a.seq = c.seq
