-- Loyalty balances after posting checkouts; points per invoice truncated separately.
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
ok AS (SELECT s.seq, s.customer_id, t.total FROM s JOIN t ON t.seq = s.seq
       WHERE NOT t.bad_product
         AND (s.customer_id IS NULL OR s.customer_id IN (SELECT customer_id FROM customers))
         AND s.store_id IN (SELECT store_id FROM stores)),
earned AS (SELECT customer_id, sum(CAST(trunc(total / 10) AS BIGINT)) AS pts FROM ok
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, CAST(c.loyalty_points + coalesce(e.pts, 0) AS BIGINT) AS loyalty_points,
       CAST(coalesce(e.pts, 0) AS BIGINT) AS points_added
FROM customers c LEFT JOIN earned e ON e.customer_id = c.customer_id
