-- Outcome of every requested task delete.
SELECT c.seq, CASE WHEN c.id IS NULL THEN 'invalid' WHEN t.id IS NULL THEN 'not_found'
                   WHEN p.id IS NULL OR a.id IS NULL OR NOT (a.role = 'admin' OR p.owner_id = c.actor_id) THEN 'forbidden' ELSE 'applied' END AS outcome, c.id
  FROM task_changes c LEFT JOIN users a ON a.id = c.actor_id LEFT JOIN tasks t ON t.id = c.id
  LEFT JOIN projects p ON p.id = t.project_id WHERE c.op = 'delete'
