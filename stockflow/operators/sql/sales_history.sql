-- Sale invoices with cashier and customer names.
SELECT i.invoice_id, i.invoice_number, i.invoice_date, i.total_amount, i.payment_method,
       u.user_name AS cashier_name, coalesce(c.full_name, 'Walk-in Customer') AS customer_name
FROM invoices i JOIN staff u ON u.user_id = i.user_id
LEFT JOIN customers c ON c.customer_id = i.customer_id
WHERE i.invoice_type = 'Sale'
