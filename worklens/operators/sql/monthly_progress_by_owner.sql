-- Each account's tasks per month over the trailing 12 months, done now.
SELECT owner_id, strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, count(*)::BIGINT AS tasks_created,
       count(*) FILTER (WHERE status = 'done')::BIGINT AS tasks_completed
  FROM (SELECT p.owner_id, t.id, t.status, t.title, t.created_at, p.name AS project_name
   FROM tasks t JOIN projects p ON p.id = t.project_id
  WHERE p.owner_id IN (SELECT id FROM users)) t WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1, 2
