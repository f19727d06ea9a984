SELECT customer_id, full_name FROM customers WHERE is_active
