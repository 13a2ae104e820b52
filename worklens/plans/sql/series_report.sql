-- The administrator's four chart series as labelled rows.
WITH s AS (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id),
top AS (SELECT u.id AS user_id, u.name AS label, count(t.id)::BIGINT AS value
          FROM users u JOIN projects p ON p.owner_id = u.id JOIN tasks t ON t.project_id = p.id
         GROUP BY u.id, u.name HAVING count(t.id) > 0 ORDER BY value DESC, user_id LIMIT 10)
SELECT 'projectsStatus' AS series, CASE status WHEN 'in_progress' THEN 'En cours' WHEN 'completed' THEN 'Terminé' WHEN 'no_tasks' THEN 'Pas de tâches' END AS label, NULL::BIGINT AS user_id, count(*)::BIGINT AS value, NULL::BIGINT AS completed
  FROM s GROUP BY status
UNION ALL SELECT 'tasksStatus', status, NULL, count(*), NULL FROM tasks GROUP BY status
UNION ALL SELECT 'userActivity', label, user_id, value, NULL FROM top
UNION ALL SELECT 'monthlyProgress', strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m'), NULL, count(*), count(*) FILTER (WHERE status = 'done')
  FROM tasks WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 2
