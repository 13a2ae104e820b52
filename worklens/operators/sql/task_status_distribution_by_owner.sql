-- Each account's tasks per raw status.
SELECT owner_id, status AS label, count(*)::BIGINT AS value FROM (SELECT p.owner_id, t.id, t.status, t.title, t.created_at, p.name AS project_name
   FROM tasks t JOIN projects p ON p.id = t.project_id
  WHERE p.owner_id IN (SELECT id FROM users)) t GROUP BY owner_id, status
