-- Every account's projects by derived status, zero-filled.
SELECT u.id AS owner_id,
       count(s.id)::BIGINT AS total,
       count(s.id) FILTER (WHERE s.status = 'completed')::BIGINT AS completed,
       count(s.id) FILTER (WHERE s.status = 'in_progress')::BIGINT AS in_progress,
       count(s.id) FILTER (WHERE s.status = 'no_tasks')::BIGINT AS no_tasks
  FROM users u LEFT JOIN (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id) s ON s.owner_id = u.id
 GROUP BY u.id
