-- Staff records for the keys named by staff_update requests.
SELECT u.user_id, u.user_name, u.user_role, u.user_email, u.user_phone, u.store_id, u.ssn, u.is_active,
       u.employee.employee_id AS employee_id, u.employee.employment_type AS employment_type,
       u.employee.shift AS shift, u.employee.position AS position, u.employee.hire_date AS hire_date,
       u.employee.can_process_returns AS can_process_returns
FROM staff u
WHERE u.user_id IN (SELECT target_id FROM requests WHERE kind = 'staff_update' AND target_id IS NOT NULL)
