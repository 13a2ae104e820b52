-- Each account's status shares of its projects and tasks with running shares.
WITH pc AS (
  SELECT owner_id, status, count(*) AS value FROM (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id) s GROUP BY 1, 2),
tc AS (
  SELECT p.owner_id, t.status, count(*) AS value FROM tasks t JOIN projects p ON p.id = t.project_id GROUP BY 1, 2),
rows AS (
  SELECT u.id AS owner_id, 'projects' AS series, o.ord, o.label, coalesce(pc.value, 0)::BIGINT AS value
    FROM users u
   CROSS JOIN (VALUES (0, 'completed', 'Terminés'), (1, 'in_progress', 'En cours'), (2, 'no_tasks', 'Pas de tâches')) o(ord, status, label)
    LEFT JOIN pc ON pc.owner_id = u.id AND pc.status = o.status
  UNION ALL
  SELECT u.id, 'tasks', o.ord, o.label, coalesce(tc.value, 0)::BIGINT
    FROM users u
   CROSS JOIN (VALUES (0, 'done', 'Terminées'), (1, 'in_progress', 'En cours'), (2, 'todo', 'À faire')) o(ord, status, label)
    LEFT JOIN tc ON tc.owner_id = u.id AND tc.status = o.status)
SELECT owner_id, series, label, value,
       value / sum(value) OVER (PARTITION BY owner_id, series) AS share,
       sum(value) OVER (PARTITION BY owner_id, series ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(value) OVER (PARTITION BY owner_id, series) AS cumulative_share
  FROM rows WHERE value > 0
