-- Home deliveries with invoice, customer and assignee.
SELECT i.delivery.delivery_id AS delivery_id, i.invoice_id, i.invoice_number, i.delivery.status AS status,
       i.delivery.created_at AS created_at, i.delivery.updated_at AS updated_at,
       i.delivery.estimated_delivery_date AS estimated_delivery_date,
       i.delivery.actual_delivery_date AS actual_delivery_date,
       c.full_name AS customer_name, c.phone_number AS customer_phone, c.address AS customer_address,
       u.user_name AS assigned_to
FROM invoices i
LEFT JOIN customers c ON c.customer_id = i.customer_id
LEFT JOIN staff u ON u.user_id = i.delivery.assigned_to_user_id
WHERE i.delivery IS NOT NULL
