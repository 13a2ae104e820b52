-- Access decision of every project change.
SELECT c.seq,
       CASE WHEN c.op = 'insert' THEN CASE WHEN a.id IS NOT NULL THEN 'ok' ELSE 'forbidden' END
            WHEN c.op IN ('update', 'delete') THEN
              CASE WHEN p.id IS NULL THEN 'not_found'
                   WHEN a.id IS NULL OR NOT (a.role = 'admin' OR p.owner_id = c.actor_id) THEN 'forbidden'
                   ELSE 'ok' END
            ELSE 'forbidden' END AS decision
  FROM project_changes c LEFT JOIN users a ON a.id = c.actor_id LEFT JOIN projects p ON p.id = c.id
