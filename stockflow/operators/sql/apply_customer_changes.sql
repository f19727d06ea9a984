-- Customers after sign-ups, edits and deactivations; new ids continue above the largest id in seq order.
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, kind, target_id, person FROM requests
           WHERE kind IN ('customer_create', 'customer_update', 'customer_deactivate')),
c AS (
  SELECT seq, ts, kind, target_id, person.full_name AS full_name, person.phone_number AS phone,
         person.address AS address,
         regexp_replace(person.phone_number, '(?i)[ ]?(ext\.|ext|x)[ ]?[0-9]+$', '') AS core
  FROM r),
v AS (
  SELECT c.*,
    CASE WHEN kind IN ('customer_update', 'customer_deactivate')
              AND (target_id IS NULL OR target_id NOT IN (SELECT customer_id FROM customers)) THEN 'unknown customer'
         WHEN kind <> 'customer_deactivate'
              AND (full_name IS NULL OR trim(regexp_replace(full_name, '\s', ' ', 'g')) = '') THEN 'bad name'
         WHEN kind <> 'customer_deactivate' AND phone IS NOT NULL AND phone <> ''
              AND NOT (regexp_full_match(core, '[0-9 +\-.()]*') AND regexp_matches(core, '[0-9]')) THEN 'bad phone'
    END AS reason
  FROM c),
ok AS (SELECT * FROM v WHERE reason IS NULL),
upd AS (SELECT target_id, arg_max(struct_pack(full_name := full_name, phone := phone, address := address, ts := ts), seq) AS e
        FROM ok WHERE kind = 'customer_update' GROUP BY target_id),
off AS (SELECT DISTINCT target_id FROM ok WHERE kind = 'customer_deactivate'),
new AS (
  SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY seq) AS customer_id,
         full_name, phone AS phone_number, address, CAST(0 AS BIGINT) AS loyalty_points, true AS is_active,
         ts AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at
  FROM ok WHERE kind = 'customer_create')
SELECT c.customer_id,
       CASE WHEN u.e IS NULL THEN c.full_name ELSE u.e.full_name END AS full_name,
       CASE WHEN u.e IS NULL THEN c.phone_number ELSE u.e.phone END AS phone_number,
       CASE WHEN u.e IS NULL THEN c.address ELSE u.e.address END AS address,
       c.loyalty_points,
       CASE WHEN o.target_id IS NOT NULL THEN false ELSE c.is_active END AS is_active,
       c.created_at,
       CASE WHEN u.e IS NULL THEN c.updated_at ELSE u.e.ts END AS updated_at
FROM customers c LEFT JOIN upd u ON u.target_id = c.customer_id LEFT JOIN off o ON o.target_id = c.customer_id
UNION ALL SELECT * FROM new
