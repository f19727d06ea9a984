-- Live products whose name contains 'milk', ignoring case.
SELECT product_id, product_name, barcode, category_id, unit_price
FROM products WHERE NOT is_deleted AND contains(lower(product_name), 'milk')
