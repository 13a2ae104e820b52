-- Rules of the stored schema broken by the snapshot.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id, 'duplicate_id' AS rule FROM users GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'users', id, 'duplicate_email' FROM users
   WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(DISTINCT id) > 1)
  UNION ALL SELECT 'users', id, 'null_required' FROM users
   WHERE name IS NULL OR email IS NULL OR password_hash IS NULL OR role IS NULL
      OR (CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL SELECT 'users', id, 'bad_role' FROM users WHERE role NOT IN ('admin', 'user')
  UNION ALL SELECT 'projects', id, 'duplicate_id' FROM projects GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'projects', id, 'null_required' FROM projects
   WHERE name IS NULL OR owner_id IS NULL OR (CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL SELECT 'projects', id, 'orphan_owner' FROM projects
   WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'tasks', id, 'duplicate_id' FROM tasks GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'tasks', id, 'null_required' FROM tasks
   WHERE project_id IS NULL OR title IS NULL OR status IS NULL
      OR (CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END) IS NULL
  UNION ALL SELECT 'tasks', id, 'bad_status' FROM tasks WHERE status NOT IN ('todo', 'in_progress', 'done')
  UNION ALL SELECT 'tasks', id, 'orphan_project' FROM tasks
   WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects))
