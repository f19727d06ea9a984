-- One row per seq with its copy count and route.
SELECT seq, any_value(ts) AS ts, any_value(kind) AS kind, CAST(count(*) AS BIGINT) AS copies,
       CASE WHEN any_value(kind) IN ('sale', 'purchase', 'return', 'transfer', 'stock_count',
         'product_create', 'product_update', 'product_delete', 'product_restore',
         'customer_create', 'customer_update', 'customer_deactivate', 'supplier_update', 'supplier_delete',
         'staff_create', 'staff_update', 'staff_toggle', 'staff_delete', 'delivery_status',
         'batch_expire', 'batch_deplete', 'inventory_delete', 'ledger_delete') THEN any_value(kind) END AS route,
       CASE WHEN any_value(kind) IN ('sale', 'purchase', 'return', 'transfer', 'stock_count',
         'product_create', 'product_update', 'product_delete', 'product_restore',
         'customer_create', 'customer_update', 'customer_deactivate', 'supplier_update', 'supplier_delete',
         'staff_create', 'staff_update', 'staff_toggle', 'staff_delete', 'delivery_status',
         'batch_expire', 'batch_deplete', 'inventory_delete', 'ledger_delete') THEN NULL ELSE 'unknown kind' END AS reason
FROM requests GROUP BY seq
