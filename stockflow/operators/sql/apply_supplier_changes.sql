-- Suppliers after contact edits and deletes of suppliers without purchases.
WITH r AS (SELECT DISTINCT seq, kind, target_id, person FROM requests
           WHERE kind IN ('supplier_update', 'supplier_delete')),
k AS (SELECT s.supplier_id,
             EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_type = 'Purchase' AND i.supplier_id = s.supplier_id) AS has_purchases
      FROM suppliers s),
del AS (SELECT r.target_id, min(r.seq) AS deleted_at FROM r JOIN k ON k.supplier_id = r.target_id
        WHERE r.kind = 'supplier_delete' AND NOT k.has_purchases GROUP BY r.target_id),
upd AS (SELECT r.target_id, arg_max(r.person, r.seq) AS person
        FROM r JOIN k ON k.supplier_id = r.target_id LEFT JOIN del ON del.target_id = r.target_id
        WHERE r.kind = 'supplier_update' AND (del.deleted_at IS NULL OR r.seq < del.deleted_at)
        GROUP BY r.target_id)
SELECT s.supplier_id,
       CASE WHEN upd.target_id IS NULL THEN s.supplier_name ELSE upd.person.full_name END AS supplier_name,
       CASE WHEN upd.target_id IS NULL THEN s.supplier_email ELSE upd.person.email END AS supplier_email,
       CASE WHEN upd.target_id IS NULL THEN s.supplier_phone ELSE upd.person.phone_number END AS supplier_phone,
       CASE WHEN upd.target_id IS NULL THEN s.supplier_address ELSE upd.person.address END AS supplier_address,
       CASE WHEN upd.target_id IS NULL THEN s.ssn ELSE upd.person.ssn END AS ssn
FROM suppliers s LEFT JOIN upd ON upd.target_id = s.supplier_id
WHERE s.supplier_id NOT IN (SELECT target_id FROM del)
