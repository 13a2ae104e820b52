-- Every account's tasks (through its projects) by status, zero-filled.
SELECT u.id AS owner_id,
       count(t.id)::BIGINT AS total,
       count(t.id) FILTER (WHERE t.status = 'todo')::BIGINT AS todo,
       count(t.id) FILTER (WHERE t.status = 'in_progress')::BIGINT AS in_progress,
       count(t.id) FILTER (WHERE t.status = 'done')::BIGINT AS done
  FROM users u
  LEFT JOIN projects p ON p.owner_id = u.id
  LEFT JOIN tasks t ON t.project_id = p.id
 GROUP BY u.id
