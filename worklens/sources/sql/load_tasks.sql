-- Typed tasks: due epoch milliseconds and creation text read as UTC.
SELECT id, project_id, title, description, status, make_timestamp(due_date * 1000) AS due_date,
       CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM tasks
