-- Products with and without soft-deleted ones.
SELECT CAST(count(*) AS BIGINT) AS all_products,
       CAST(count(*) FILTER (WHERE NOT is_deleted) AS BIGINT) AS live_products
FROM products
