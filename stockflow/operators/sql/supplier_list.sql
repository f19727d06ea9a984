SELECT supplier_id, supplier_name FROM suppliers
