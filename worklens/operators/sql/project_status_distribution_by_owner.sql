-- Each account's projects per derived status with French labels.
SELECT owner_id, CASE status WHEN 'in_progress' THEN 'En cours' WHEN 'completed' THEN 'Terminé' WHEN 'no_tasks' THEN 'Pas de tâches' END AS label, count(*)::BIGINT AS value
  FROM (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id) s WHERE owner_id IN (SELECT id FROM users)
 GROUP BY owner_id, status
