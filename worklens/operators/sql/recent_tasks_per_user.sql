-- Each account's five newest tasks with project names.
SELECT owner_id, rank, id, title, status, created_at, project_name FROM (
  SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY try_strptime(created_at, '%Y-%m-%d %H:%M:%S') DESC, id DESC) AS INTEGER) AS rank,
         id, title, status, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, project_name
    FROM (SELECT p.owner_id, t.id, t.status, t.title, t.created_at, p.name AS project_name
   FROM tasks t JOIN projects p ON p.id = t.project_id
  WHERE p.owner_id IN (SELECT id FROM users)) t) WHERE rank <= 5
