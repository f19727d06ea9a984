-- Barcode keys (trimmed, lower-cased) held by two or more products.
WITH k AS (SELECT lower(regexp_replace(barcode, '^\s+|\s+$', '', 'g')) AS barcode_key, product_id FROM products)
SELECT barcode_key, CAST(count(*) AS BIGINT) AS product_count, list_sort(list(product_id)) AS product_ids
FROM k WHERE barcode_key IS NOT NULL AND barcode_key <> ''
GROUP BY barcode_key HAVING count(*) >= 2
