-- Outcome of every requested role change.
SELECT c.seq, CASE WHEN coalesce(a.role, '') <> 'admin' THEN 'forbidden' WHEN c.id IS NULL OR c.role IS NULL OR c.role NOT IN ('admin', 'user') THEN 'invalid'
                   ELSE 'applied' END AS outcome, c.id
  FROM user_changes c LEFT JOIN users a ON a.id = c.actor_id WHERE c.op = 'set_role'
