-- Every task, newest first.
SELECT row_number() OVER (ORDER BY try_strptime(created_at, '%Y-%m-%d %H:%M:%S') DESC, id DESC)::BIGINT AS position,
       id, project_id, title, description, status,
       make_timestamp(due_date * 1000) AS due_date, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
  FROM tasks
