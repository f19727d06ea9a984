-- Active customers with an address placeholder.
SELECT customer_id, full_name, phone_number, coalesce(address, 'No Address') AS address,
       loyalty_points, created_at
FROM customers WHERE is_active
