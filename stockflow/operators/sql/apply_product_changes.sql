-- Products after creates, edits, soft deletes and restores; new ids continue above the largest
-- id in seq order, and a blank new barcode becomes the request time to the millisecond plus the id.
WITH r AS (SELECT DISTINCT ON (seq) * FROM requests
           WHERE kind IN ('product_create', 'product_update', 'product_delete', 'product_restore')),
c AS (
  SELECT seq, ts, kind, target_id, user_id,
         product.product_name AS name, product.category_id AS category_id,
         product.unit_cost AS cost, product.unit_price AS price, product.barcode AS barcode,
         product.manufacturer AS manufacturer,
         coalesce(product.reorder_level, 10) AS reorder,
         CASE WHEN product.barcode IS NULL OR trim(regexp_replace(product.barcode, '\s', ' ', 'g')) = ''
              THEN NULL ELSE lower(product.barcode) END AS bkey,
         kind IN ('product_create', 'product_update') AS is_write
  FROM r),
holders AS (SELECT lower(barcode) AS bkey, count(*) AS n, max(product_id) AS holder
            FROM products WHERE barcode IS NOT NULL GROUP BY 1),
pre AS (
  SELECT c.*,
    CASE WHEN kind IN ('product_update', 'product_delete', 'product_restore')
              AND (target_id IS NULL OR target_id NOT IN (SELECT product_id FROM products)) THEN 'unknown product'
         WHEN is_write AND (name IS NULL OR trim(regexp_replace(name, '\s', ' ', 'g')) = '') THEN 'bad name'
         WHEN is_write AND (category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories)) THEN 'bad category'
         WHEN is_write AND (cost IS NULL OR price IS NULL OR cost < 0 OR price < 0 OR reorder < 0) THEN 'bad amount'
         WHEN is_write AND price < cost THEN 'price below cost'
         WHEN is_write AND h.bkey IS NOT NULL
              AND (h.n > 1 OR NOT coalesce(kind = 'product_update' AND h.holder = target_id, false)) THEN 'barcode taken'
    END AS pre
  FROM c LEFT JOIN holders h ON h.bkey = c.bkey),
claims AS (
  SELECT bkey, min(seq) AS first_seq,
         arg_min_null(CASE WHEN kind = 'product_update' THEN target_id END, seq) AS owner
  FROM pre WHERE pre IS NULL AND is_write AND bkey IS NOT NULL GROUP BY bkey),
ok AS (
  SELECT pre.* FROM pre LEFT JOIN claims cl ON cl.bkey = pre.bkey
  WHERE pre.pre IS NULL
    AND (pre.bkey IS NULL OR NOT pre.is_write OR pre.seq = cl.first_seq
         OR (pre.kind = 'product_update' AND pre.target_id = cl.owner))),
edit AS (
  SELECT target_id, arg_max(struct_pack(name := name, barcode := barcode, category_id := category_id,
                                        manufacturer := manufacturer, cost := cost, price := price,
                                        reorder := reorder), seq) AS e
  FROM ok WHERE kind = 'product_update' GROUP BY target_id),
flag AS (SELECT target_id, arg_max(kind = 'product_delete', seq) AS d FROM ok
         WHERE kind IN ('product_delete', 'product_restore') GROUP BY target_id),
created AS (
  SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY seq) AS product_id,
         name, barcode, category_id, manufacturer, cost, price, reorder, ts
  FROM ok WHERE kind = 'product_create')
SELECT p.product_id,
       CASE WHEN e.e IS NULL THEN p.product_name ELSE e.e.name END AS product_name,
       CASE WHEN e.e IS NULL THEN p.barcode ELSE e.e.barcode END AS barcode,
       CASE WHEN e.e IS NULL THEN p.category_id ELSE e.e.category_id END AS category_id,
       CASE WHEN e.e IS NULL THEN p.manufacturer ELSE e.e.manufacturer END AS manufacturer,
       CASE WHEN e.e IS NULL THEN p.unit_cost ELSE e.e.cost END AS unit_cost,
       CASE WHEN e.e IS NULL THEN p.unit_price ELSE e.e.price END AS unit_price,
       CAST(CASE WHEN e.e IS NULL THEN p.reorder_level ELSE e.e.reorder END AS INTEGER) AS reorder_level,
       coalesce(f.d, p.is_deleted) AS is_deleted
FROM products p LEFT JOIN edit e ON e.target_id = p.product_id LEFT JOIN flag f ON f.target_id = p.product_id
UNION ALL
SELECT product_id, name,
       CASE WHEN barcode IS NULL OR trim(regexp_replace(barcode, '\s', ' ', 'g')) = ''
            THEN strftime(ts, '%Y%m%d%H%M%S') || lpad(CAST(CAST(floor((microsecond(ts) % 1000000) / 1000) AS INTEGER) AS VARCHAR), 3, '0')
                 || '-' || CAST(product_id AS VARCHAR)
            ELSE barcode END,
       category_id, manufacturer, cost, price, CAST(reorder AS INTEGER), false
FROM created
