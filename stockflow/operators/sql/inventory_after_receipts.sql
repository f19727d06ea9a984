-- Stock after receiving accepted purchase orders; new rows get ids above the largest id,
-- ordered by the last order touching them, then product and store.
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, user_id, supplier_id, store_id, items_json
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
ok AS (
  SELECT v.seq FROM v JOIN per ON per.seq = v.seq
  WHERE v.user_id IS NOT NULL AND v.supplier_id > 0 AND v.store_id > 0 AND v.n > 0
    AND NOT per.bad_elem AND NOT per.bad_id AND NOT per.bad_product
    AND v.supplier_id IN (SELECT supplier_id FROM suppliers) AND v.store_id IN (SELECT store_id FROM stores)
    AND v.seq IN (SELECT seq FROM m)),
recv AS (
  SELECT m.product_id, v.store_id, sum(m.quantity) AS q, max(v.seq) AS last_seq, arg_max(v.ts, v.seq) AS last_ts
  FROM m JOIN v ON v.seq = m.seq WHERE m.seq IN (SELECT seq FROM ok) GROUP BY m.product_id, v.store_id),
fresh AS (
  SELECT recv.* FROM recv
  WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = recv.product_id AND i.store_id = recv.store_id))
SELECT i.inventory_id, i.product_id, i.store_id,
       CAST(i.quantity_on_hand + coalesce(recv.q, 0) AS INTEGER) AS quantity_on_hand, i.quantity_stored,
       coalesce(recv.last_ts, i.last_updated) AS last_updated
FROM inventory i LEFT JOIN recv ON recv.product_id = i.product_id AND recv.store_id = i.store_id
UNION ALL
SELECT (SELECT coalesce(max(inventory_id), 0) FROM inventory)
         + 2 * row_number() OVER (ORDER BY last_seq, product_id, store_id),
       product_id, store_id, CAST(q AS INTEGER), 0, last_ts
FROM fresh
