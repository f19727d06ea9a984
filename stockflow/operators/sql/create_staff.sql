-- Outcome of each new staff account; user ids continue above the largest id in seq order.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, ts, actor_role, store_id AS actor_store,
         nullif(account.user_name, '') AS user_name, nullif(account.user_role, '') AS user_role,
         nullif(account.user_email, '') AS email, nullif(account.user_phone, '') AS phone,
         account.store_id AS store_id, account.hire_date AS hire_date
  FROM requests WHERE kind = 'staff_create'),
c AS (
  SELECT r.*,
    CASE WHEN user_name IS NULL OR NOT regexp_full_match(user_name, '[A-Za-z0-9_]+') THEN 'bad user name'
         WHEN user_role IS NULL THEN 'no role'
         WHEN user_role <> 'Admin' AND (store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores)) THEN 'bad store'
         WHEN (email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+'))
           OR (phone IS NOT NULL AND NOT (regexp_full_match(regexp_replace(phone, '(?i)[ ]?(ext\.|ext|x)[ ]?[0-9]+$', ''), '[0-9 +\-.()]*')
                                          AND regexp_matches(regexp_replace(phone, '(?i)[ ]?(ext\.|ext|x)[ ]?[0-9]+$', ''), '[0-9]')))
           THEN 'bad contact'
         WHEN actor_role = 'Manager' AND store_id IS DISTINCT FROM actor_store THEN 'other store'
         WHEN lower(user_name) IN (SELECT lower(user_name) FROM staff) THEN 'name taken'
    END AS pre
  FROM r),
f AS (SELECT lower(user_name) AS k, min(seq) AS first_seq FROM c WHERE pre IS NULL GROUP BY 1),
o AS (SELECT c.*, coalesce(pre, CASE WHEN c.seq <> f.first_seq THEN 'name taken' END) AS reason
      FROM c LEFT JOIN f ON f.k = lower(c.user_name)),
a AS (SELECT seq, (SELECT coalesce(max(user_id), 0) FROM staff) + row_number() OVER (ORDER BY seq) AS user_id
      FROM o WHERE reason IS NULL)
SELECT o.seq, CASE WHEN o.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, o.reason,
       a.user_id, o.user_name, o.user_role, o.store_id,
       coalesce(a.seq IS NOT NULL AND o.user_role <> 'Admin', false) AS has_employee,
       CASE WHEN a.seq IS NOT NULL AND o.user_role <> 'Admin' THEN coalesce(o.hire_date, o.ts) END AS hire_date
FROM o LEFT JOIN a ON a.seq = o.seq
