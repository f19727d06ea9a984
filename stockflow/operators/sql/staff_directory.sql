-- Staff as an Admin sees them.
SELECT u.user_id, u.user_name, u.user_role, u.user_email, u.user_phone, u.store_id, s.store_name,
       u.is_active, u.employee.position AS position, u.employee.hire_date AS hire_date, u.created_at
FROM staff u LEFT JOIN stores s ON s.store_id = u.store_id
