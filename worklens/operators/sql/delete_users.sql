-- Outcome of every requested account delete.
SELECT c.seq, CASE WHEN coalesce(a.role, '') <> 'admin' THEN 'forbidden' WHEN c.id IS NULL OR c.id = c.actor_id THEN 'invalid'
                   WHEN t.id IS NULL THEN 'not_found' ELSE 'applied' END AS outcome, c.id
  FROM user_changes c LEFT JOIN users a ON a.id = c.actor_id LEFT JOIN users t ON t.id = c.id WHERE c.op = 'delete'
