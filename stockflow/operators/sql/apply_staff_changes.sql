-- Staff after creates, edits, toggles and deletes, with employee records; new user and
-- employee ids continue above the largest ones (creates by seq, then edit upserts by user id).
WITH req AS (SELECT DISTINCT ON (seq) * FROM requests
             WHERE kind IN ('staff_create', 'staff_update', 'staff_toggle', 'staff_delete')),
ext AS (SELECT '(?i)[ ]?(ext\.|ext|x)[ ]?[0-9]+$' AS p),
hist AS (SELECT user_id FROM invoices UNION SELECT created_by_id FROM inventory_transactions),
del AS (
  SELECT target_id, min(seq) AS deleted_at FROM req
  WHERE kind = 'staff_delete' AND actor_role = 'Admin' AND target_id IN (SELECT user_id FROM staff)
    AND target_id NOT IN (SELECT user_id FROM hist WHERE user_id IS NOT NULL)
  GROUP BY target_id),
cr0 AS (
  SELECT seq, ts, actor_role, store_id AS actor_store,
         nullif(account.user_name, '') AS user_name, nullif(account.user_role, '') AS user_role,
         nullif(account.user_email, '') AS email, nullif(account.user_phone, '') AS phone,
         nullif(account.ssn, '') AS ssn, nullif(account.employment_type, '') AS employment_type,
         nullif(account.shift, '') AS shift, nullif(account."position", '') AS pos,
         account.store_id AS store_id, account.hire_date AS hire_date,
         account.can_process_returns AS cpr
  FROM req WHERE kind = 'staff_create'),
cr1 AS (
  SELECT cr0.*,
    CASE WHEN user_name IS NULL OR NOT regexp_full_match(user_name, '[A-Za-z0-9_]+') THEN 'bad user name'
         WHEN user_role IS NULL THEN 'no role'
         WHEN user_role <> 'Admin' AND (store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores)) THEN 'bad store'
         WHEN (email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+'))
           OR (phone IS NOT NULL AND NOT (regexp_full_match(regexp_replace(phone, (SELECT p FROM ext), ''), '[0-9 +\-.()]*')
                                          AND regexp_matches(regexp_replace(phone, (SELECT p FROM ext), ''), '[0-9]')))
           THEN 'bad contact'
         WHEN actor_role = 'Manager' AND store_id IS DISTINCT FROM actor_store THEN 'other store'
         WHEN EXISTS (SELECT 1 FROM staff s LEFT JOIN del ON del.target_id = s.user_id
                      WHERE lower(s.user_name) = lower(cr0.user_name) AND cr0.seq < coalesce(del.deleted_at, 9223372036854775807))
           THEN 'name taken' END AS pre
  FROM cr0),
crf AS (SELECT lower(user_name) AS k, min(seq) AS first_seq FROM cr1 WHERE pre IS NULL GROUP BY 1),
created AS (
  SELECT cr1.*, (SELECT coalesce(max(user_id), 0) FROM staff) + row_number() OVER (ORDER BY cr1.seq) AS user_id
  FROM cr1 JOIN crf ON crf.k = lower(cr1.user_name) AND crf.first_seq = cr1.seq WHERE cr1.pre IS NULL),
created_emp AS (
  SELECT seq, (SELECT coalesce(max(employee.employee_id), 0) FROM staff)
              + row_number() OVER (ORDER BY seq) AS employee_id
  FROM created WHERE user_role <> 'Admin'),
ed0 AS (
  SELECT r.seq, r.ts, r.target_id, r.actor_role, r.store_id AS actor_store,
         nullif(r.account.user_role, '') AS user_role, nullif(r.account.user_email, '') AS email,
         nullif(r.account.user_phone, '') AS phone, nullif(r.account.ssn, '') AS ssn,
         nullif(r.account.employment_type, '') AS employment_type, nullif(r.account.shift, '') AS shift,
         nullif(r.account."position", '') AS pos, r.account.store_id AS store_id,
         r.account.is_active AS is_active, r.account.hire_date AS hire_date,
         r.account.can_process_returns AS cpr,
         (r.target_id IS NULL OR r.target_id NOT IN (SELECT user_id FROM staff)
          OR r.seq > coalesce(d.deleted_at, 9223372036854775807)) AS gone
  FROM req r LEFT JOIN del d ON d.target_id = r.target_id WHERE r.kind = 'staff_update'),
ed AS (
  SELECT * FROM ed0
  WHERE NOT gone AND user_role IS NOT NULL
    AND (store_id IS NULL OR store_id IN (SELECT store_id FROM stores))
    AND NOT ((email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+'))
             OR (phone IS NOT NULL AND NOT (regexp_full_match(regexp_replace(phone, (SELECT p FROM ext), ''), '[0-9 +\-.()]*')
                                            AND regexp_matches(regexp_replace(phone, (SELECT p FROM ext), ''), '[0-9]'))))
    AND NOT (actor_role = 'Manager' AND store_id IS DISTINCT FROM actor_store)),
last_edit AS (SELECT target_id, arg_max(ed, seq) AS e FROM ed GROUP BY target_id),
removed AS (SELECT target_id, max(seq) AS at FROM ed WHERE user_role = 'Admin' GROUP BY target_id),
record AS (
  SELECT ed.target_id, arg_max(ed, ed.seq) AS r, arg_max(ed.hire_date, ed.seq) FILTER (ed.hire_date IS NOT NULL) AS hired,
         arg_min(ed.ts, ed.seq) AS first_ts
  FROM ed LEFT JOIN removed rm ON rm.target_id = ed.target_id
  WHERE ed.user_role <> 'Admin' AND ed.store_id IS NOT NULL AND (rm.at IS NULL OR ed.seq > rm.at)
  GROUP BY ed.target_id),
tg AS (
  SELECT r.target_id, count(*) AS flips FROM req r
  LEFT JOIN del d ON d.target_id = r.target_id LEFT JOIN last_edit le ON le.target_id = r.target_id
  WHERE r.kind = 'staff_toggle' AND r.actor_role IN ('Admin', 'Manager')
    AND r.target_id IN (SELECT user_id FROM staff) AND r.seq <= coalesce(d.deleted_at, 9223372036854775807)
    AND (le.e IS NULL OR r.seq > le.e.seq)
  GROUP BY r.target_id),
surv AS (
  SELECT s.*, CASE WHEN rm.at IS NULL THEN employee END AS kept, rc.r, rc.hired, rc.first_ts,
         le.e, coalesce(tg.flips, 0) AS flips FROM staff s
  LEFT JOIN removed rm ON rm.target_id = s.user_id LEFT JOIN record rc ON rc.target_id = s.user_id
  LEFT JOIN last_edit le ON le.target_id = s.user_id LEFT JOIN tg ON tg.target_id = s.user_id
  WHERE s.user_id NOT IN (SELECT target_id FROM del)),
new_emp AS (
  SELECT user_id, (SELECT coalesce(max(x), 0) FROM (SELECT employee.employee_id AS x FROM staff
                                                   UNION ALL SELECT employee_id FROM created_emp))
                  + row_number() OVER (ORDER BY user_id) AS employee_id
  FROM surv WHERE r IS NOT NULL AND kept IS NULL),
act AS (SELECT surv.*, CASE WHEN e IS NULL THEN is_active ELSE e.is_active END AS a FROM surv)
SELECT act.user_id, act.user_name,
       CASE WHEN e IS NULL THEN user_role ELSE e.user_role END AS user_role,
       CASE WHEN e IS NULL THEN user_email ELSE e.email END AS user_email,
       CASE WHEN e IS NULL THEN user_phone ELSE e.phone END AS user_phone,
       CASE WHEN e IS NULL THEN store_id ELSE e.store_id END AS store_id,
       CASE WHEN e IS NULL THEN ssn ELSE e.ssn END AS ssn,
       CASE WHEN flips % 2 = 1 THEN NOT a ELSE a END AS is_active,
       created_at,
       CASE WHEN r IS NULL THEN kept ELSE struct_pack(
                 employee_id := coalesce(kept.employee_id, ne.employee_id), store_id := r.store_id,
                 hire_date := coalesce(hired, kept.hire_date, first_ts),
                 employment_type := r.employment_type, shift := r.shift, "position" := r.pos,
                 can_process_returns := coalesce(r.cpr, false),
                 created_at := coalesce(kept.created_at, first_ts)) END AS employee
FROM act LEFT JOIN new_emp ne ON ne.user_id = act.user_id
UNION ALL
SELECT c.user_id, c.user_name, c.user_role, c.email, c.phone, c.store_id, c.ssn, true, c.ts,
       CASE WHEN c.user_role = 'Admin' THEN NULL ELSE struct_pack(
            employee_id := ce.employee_id, store_id := c.store_id, hire_date := coalesce(c.hire_date, c.ts),
            employment_type := c.employment_type, shift := c.shift, "position" := c.pos,
            can_process_returns := coalesce(c.cpr, false), created_at := c.ts) END
FROM created c LEFT JOIN created_emp ce ON ce.seq = c.seq
