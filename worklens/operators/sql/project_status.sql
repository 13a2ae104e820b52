-- Each project's status derived from its tasks.
SELECT id, owner_id, status FROM (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id) s
