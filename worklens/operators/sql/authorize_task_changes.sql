-- Access decision of every task change; inserts are judged on the project they name.
SELECT c.seq,
       CASE WHEN c.op = 'insert' THEN
              CASE WHEN ip.id IS NULL OR a.id IS NULL OR NOT (a.role = 'admin' OR ip.owner_id = c.actor_id) THEN 'forbidden' ELSE 'ok' END
            WHEN c.op IN ('update', 'set_status', 'delete') THEN
              CASE WHEN t.id IS NULL THEN 'not_found'
                   WHEN tp.id IS NULL OR a.id IS NULL OR NOT (a.role = 'admin' OR tp.owner_id = c.actor_id) THEN 'forbidden'
                   ELSE 'ok' END
            ELSE 'forbidden' END AS decision
  FROM task_changes c
  LEFT JOIN users a ON a.id = c.actor_id
  LEFT JOIN projects ip ON c.op = 'insert' AND ip.id = CASE WHEN regexp_matches(c.project_id, '^[+-]?[0-9]+$') THEN try_cast(c.project_id AS BIGINT) END
  LEFT JOIN tasks t ON t.id = c.id
  LEFT JOIN projects tp ON tp.id = t.project_id
