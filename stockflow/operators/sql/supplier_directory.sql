-- Supplier contact records.
SELECT supplier_id, supplier_name, supplier_email, supplier_phone, supplier_address, ssn FROM suppliers
