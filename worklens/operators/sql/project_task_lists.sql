-- Each existing project's tasks, newest first per project.
SELECT t.project_id, p.owner_id, t.id, t.title, t.status, try_strptime(t.created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       row_number() OVER (PARTITION BY t.project_id ORDER BY try_strptime(t.created_at, '%Y-%m-%d %H:%M:%S') DESC, t.id DESC)::BIGINT AS position
  FROM tasks t JOIN projects p ON p.id = t.project_id
