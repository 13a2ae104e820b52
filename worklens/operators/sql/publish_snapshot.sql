-- Rows of the three exports that break a stored rule or hang on one that does.
WITH u AS (
  SELECT id, email,
         CASE WHEN created_at IS NULL OR name IS NULL OR email IS NULL OR password_hash IS NULL OR role IS NULL THEN 'null_required'
              WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL
                OR (locked_until IS NOT NULL AND try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL) THEN 'bad_time'
              WHEN role NOT IN ('admin', 'user') THEN 'bad_role' END AS reason
    FROM users),
u2 AS (
  SELECT id, CASE WHEN reason IS NULL AND id > min(id) FILTER (reason IS NULL) OVER (PARTITION BY email) THEN 'duplicate_email' ELSE reason END AS reason
    FROM u),
p AS (
  SELECT id,
         CASE WHEN created_at IS NULL OR name IS NULL OR owner_id IS NULL THEN 'null_required'
              WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN owner_id NOT IN (SELECT id FROM u2 WHERE reason IS NULL) THEN 'orphan_owner' END AS reason
    FROM projects),
t AS (
  SELECT id,
         CASE WHEN created_at IS NULL OR project_id IS NULL OR title IS NULL OR status IS NULL THEN 'null_required'
              WHEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN status NOT IN ('todo', 'in_progress', 'done') THEN 'bad_status'
              WHEN project_id NOT IN (SELECT id FROM p WHERE reason IS NULL) THEN 'orphan_project' END AS reason
    FROM tasks)
SELECT 'users' AS table_name, id, reason FROM u2 WHERE reason IS NOT NULL
UNION ALL SELECT 'projects', id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'tasks', id, reason FROM t WHERE reason IS NOT NULL
