-- Every project's three lanes with counts and tasks newest first; empty lanes as one null row.
WITH t AS (
  SELECT t.project_id, t.status, t.id AS task_id,
         row_number() OVER (PARTITION BY t.project_id, t.status ORDER BY try_strptime(t.created_at, '%Y-%m-%d %H:%M:%S') DESC, t.id DESC)::BIGINT AS position,
         count(*) OVER (PARTITION BY t.project_id, t.status)::BIGINT AS lane_count
    FROM tasks t JOIN projects p ON p.id = t.project_id
   WHERE t.status IN ('todo', 'in_progress', 'done'))
SELECT project_id, status, lane_count, task_id, position FROM t
UNION ALL
SELECT p.id, l.status, 0::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM projects p CROSS JOIN (VALUES ('todo'), ('in_progress'), ('done')) l(status)
 WHERE NOT EXISTS (SELECT 1 FROM tasks x WHERE x.project_id = p.id AND x.status = l.status)
