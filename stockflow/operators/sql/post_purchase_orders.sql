-- Outcome of each purchase request; invoice ids continue above the largest id in seq order.
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, user_id, supplier_id, store_id, payment_method, items_json
           FROM requests WHERE kind = 'purchase'),
v AS (SELECT r.*,
             CASE WHEN items_json IS NOT NULL AND ltrim(items_json) LIKE '[%' AND json_valid(items_json)
                  THEN json_array_length(items_json) END AS n
      FROM r),
it AS (SELECT v.seq, i - 1 AS pos,
              json_type(v.items_json, '$[' || (i - 1) || ']') AS t,
              coalesce(json_extract_string(v.items_json, '$[' || (i - 1) || '].ProductId'),
                       json_extract_string(v.items_json, '$[' || (i - 1) || '].productId')) AS pid,
              coalesce(json_extract_string(v.items_json, '$[' || (i - 1) || '].Quantity'),
                       json_extract_string(v.items_json, '$[' || (i - 1) || '].quantity')) AS qty,
              coalesce(json_extract_string(v.items_json, '$[' || (i - 1) || '].UnitCost'),
                       json_extract_string(v.items_json, '$[' || (i - 1) || '].unitCost')) AS cost
       FROM v, range(1, CAST(coalesce(v.n, 0) AS BIGINT) + 1) AS g(i)),
items AS (SELECT seq, pos, t, TRY_CAST(trim(pid) AS BIGINT) AS product_id, TRY_CAST(qty AS INTEGER) AS quantity,
                 TRY_CAST(cost AS DECIMAL(18,2)) AS unit_cost FROM it),
per AS (SELECT seq, bool_or(t <> 'OBJECT') AS bad_elem, bool_or(product_id IS NULL) AS bad_id,
               bool_or(product_id NOT IN (SELECT product_id FROM products)) AS bad_product
        FROM items GROUP BY seq),
m AS (SELECT seq, product_id, CAST(sum(quantity) AS INTEGER) AS quantity, arg_min(unit_cost, pos) AS unit_cost,
             min(pos) AS first_pos
      FROM items WHERE quantity >= 1 AND unit_cost > 0 GROUP BY seq, product_id),
c AS (
  SELECT v.seq, v.supplier_id, v.store_id, v.payment_method,
         CASE WHEN v.user_id IS NULL THEN 'no user'
              WHEN v.supplier_id IS NULL OR v.supplier_id <= 0 OR v.store_id IS NULL OR v.store_id <= 0 THEN 'bad header'
              WHEN v.n IS NULL OR v.n = 0 OR per.bad_elem THEN 'bad items'
              WHEN per.bad_id THEN 'bad product id'
              WHEN v.supplier_id NOT IN (SELECT supplier_id FROM suppliers)
                OR v.store_id NOT IN (SELECT store_id FROM stores) OR per.bad_product THEN 'unknown key'
              WHEN v.seq NOT IN (SELECT seq FROM m) THEN 'bad items' END AS reason
  FROM v LEFT JOIN per ON per.seq = v.seq),
tot AS (SELECT seq, CAST(count(*) AS INTEGER) AS n, CAST(sum(CAST(quantity * unit_cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
        FROM m GROUP BY seq),
a AS (SELECT c.seq, (SELECT coalesce(max(invoice_id), 0) FROM invoices) + 2 * row_number() OVER (ORDER BY c.seq) AS invoice_id
      FROM c WHERE reason IS NULL)
SELECT c.seq, CASE WHEN c.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, c.reason,
       a.invoice_id, c.supplier_id, c.store_id,
       CASE WHEN a.seq IS NULL THEN NULL ELSE coalesce(c.payment_method, 'Cash') END AS payment_method,
       CASE WHEN a.seq IS NULL THEN NULL ELSE tot.n END AS line_count,
       CASE WHEN a.seq IS NULL THEN NULL ELSE tot.total END AS total_amount
FROM c LEFT JOIN a ON a.seq = c.seq LEFT JOIN tot ON tot.seq = c.seq
