-- Outcome of every requested project delete.
SELECT c.seq, CASE WHEN c.id IS NULL THEN 'invalid' WHEN p.id IS NULL THEN 'not_found'
                   WHEN a.id IS NULL OR NOT (a.role = 'admin' OR p.owner_id = c.actor_id) THEN 'forbidden' ELSE 'applied' END AS outcome, c.id
  FROM project_changes c LEFT JOIN users a ON a.id = c.actor_id LEFT JOIN projects p ON p.id = c.id WHERE c.op = 'delete'
