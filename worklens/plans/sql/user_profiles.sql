-- Every account's profile with all owned projects and their tasks.
WITH pl AS (SELECT owner_id, list({'id': id, 'name': name, 'description': description, 'created_at': try_strptime(created_at, '%Y-%m-%d %H:%M:%S')} ORDER BY id) AS projects
              FROM projects GROUP BY owner_id),
tl AS (SELECT owner_id, list({'id': id, 'title': title, 'status': status, 'created_at': try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), 'project_name': project_name}
                            ORDER BY try_strptime(created_at, '%Y-%m-%d %H:%M:%S') DESC, id DESC) AS tasks,
              count(*) FILTER (WHERE status = 'done') AS d, count(*) FILTER (WHERE status = 'todo') AS td,
              count(*) FILTER (WHERE status = 'in_progress') AS ip
         FROM (SELECT t.*, p.owner_id, p.name AS project_name FROM tasks t JOIN projects p ON p.id = t.project_id) GROUP BY owner_id)
SELECT u.id, u.name, u.email, u.role, CAST(coalesce(u.failed_login_attempts, 0) AS INTEGER) AS failed_login_attempts,
       try_strptime(u.locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') AS locked_until, try_strptime(u.created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       coalesce(try_strptime(u.locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2025-01-01 00:00:00', false) AS is_locked,
       coalesce(pl.projects, []) AS projects, coalesce(tl.tasks, []) AS tasks,
       len(coalesce(pl.projects, []))::BIGINT AS project_count, len(coalesce(tl.tasks, []))::BIGINT AS task_count,
       coalesce(tl.d, 0)::BIGINT AS completed_tasks, coalesce(tl.td, 0)::BIGINT AS pending_tasks, coalesce(tl.ip, 0)::BIGINT AS in_progress_tasks
  FROM users u LEFT JOIN pl ON pl.owner_id = u.id LEFT JOIN tl ON tl.owner_id = u.id
