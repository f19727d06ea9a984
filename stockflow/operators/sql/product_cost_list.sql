SELECT product_id, product_name, unit_cost FROM products
