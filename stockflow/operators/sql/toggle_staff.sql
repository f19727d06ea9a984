-- Active flags after permitted toggles.
WITH r AS (SELECT DISTINCT seq, target_id, actor_role FROM requests WHERE kind = 'staff_toggle'),
f AS (SELECT target_id, count(*) AS n FROM r WHERE actor_role IN ('Admin', 'Manager')
      AND target_id IN (SELECT user_id FROM staff) GROUP BY target_id)
SELECT s.user_id, CASE WHEN coalesce(f.n, 0) % 2 = 1 THEN NOT s.is_active ELSE s.is_active END AS is_active,
       CAST(coalesce(f.n, 0) AS BIGINT) AS flips
FROM staff s LEFT JOIN f ON f.target_id = s.user_id
