-- Price changes made by accepted product edits, old price from the data.
WITH r AS (SELECT DISTINCT ON (seq) * FROM requests
           WHERE kind IN ('product_create', 'product_update', 'product_delete', 'product_restore')),
c AS (
  SELECT seq, ts, kind, target_id, user_id,
         product.product_name AS name, product.category_id AS category_id,
         product.unit_cost AS cost, product.unit_price AS price,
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
upd AS (
  SELECT ok.seq, ok.ts, ok.user_id, ok.target_id AS product_id, ok.price AS new_price,
         coalesce(lag(ok.price) OVER (PARTITION BY ok.target_id ORDER BY ok.seq), p.unit_price) AS old_price
  FROM ok JOIN products p ON p.product_id = ok.target_id
  WHERE ok.kind = 'product_update')
SELECT seq, product_id, old_price, new_price, ts AS changed_at, user_id AS changed_by_user_id
FROM upd WHERE old_price <> new_price
