-- Every account's own chart series as labelled rows.
WITH s AS (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id)
SELECT owner_id, 'projectsStatus' AS series, CASE status WHEN 'in_progress' THEN 'En cours' WHEN 'completed' THEN 'Terminé' WHEN 'no_tasks' THEN 'Pas de tâches' END AS label, NULL::BIGINT AS project_id, count(*)::BIGINT AS value,
       NULL::BIGINT AS completed
  FROM s WHERE owner_id IN (SELECT id FROM users) GROUP BY owner_id, status
UNION ALL SELECT owner_id, 'tasksStatus', status, NULL, count(*), NULL FROM (SELECT t.*, p.owner_id, p.name AS project_name FROM tasks t JOIN projects p ON p.id = t.project_id WHERE p.owner_id IN (SELECT id FROM users)) t GROUP BY owner_id, status
UNION ALL SELECT p.owner_id, 'projectActivity', p.name, p.id, count(t.id), NULL
  FROM projects p LEFT JOIN tasks t ON t.project_id = p.id WHERE p.owner_id IN (SELECT id FROM users) GROUP BY p.owner_id, p.id, p.name
UNION ALL SELECT owner_id, 'monthlyProgress', strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m'), NULL, count(*), count(*) FILTER (WHERE status = 'done')
  FROM (SELECT t.*, p.owner_id, p.name AS project_name FROM tasks t JOIN projects p ON p.id = t.project_id WHERE p.owner_id IN (SELECT id FROM users)) t WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1, 3
