-- Every account's own overview.
WITH s AS (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id),
d AS (SELECT owner_id, strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date, count(*)::BIGINT AS count FROM (SELECT t.*, p.owner_id, p.name AS project_name FROM tasks t JOIN projects p ON p.id = t.project_id WHERE p.owner_id IN (SELECT id FROM users)) t
       WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY 1, 2),
dr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY date DESC) AS r FROM d) WHERE r <= 30),
dl AS (SELECT owner_id, list({'date': date, 'count': count} ORDER BY date DESC) AS a FROM dr GROUP BY 1),
ps AS (SELECT owner_id, count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS c,
              count(*) FILTER (WHERE status = 'in_progress') AS ip, count(*) FILTER (WHERE status = 'no_tasks') AS n
         FROM s GROUP BY 1),
ts AS (SELECT owner_id, count(*) AS total, count(*) FILTER (WHERE status = 'todo') AS td,
              count(*) FILTER (WHERE status = 'in_progress') AS ip, count(*) FILTER (WHERE status = 'done') AS dn
         FROM (SELECT t.*, p.owner_id, p.name AS project_name FROM tasks t JOIN projects p ON p.id = t.project_id WHERE p.owner_id IN (SELECT id FROM users)) t GROUP BY 1)
SELECT u.id AS owner_id, coalesce(ps.total, 0)::BIGINT AS projects_total, coalesce(ps.c, 0)::BIGINT AS projects_completed,
       coalesce(ps.ip, 0)::BIGINT AS projects_in_progress, coalesce(ps.n, 0)::BIGINT AS projects_no_tasks,
       coalesce(ts.total, 0)::BIGINT AS tasks_total, coalesce(ts.td, 0)::BIGINT AS tasks_todo,
       coalesce(ts.ip, 0)::BIGINT AS tasks_in_progress, coalesce(ts.dn, 0)::BIGINT AS tasks_done,
       coalesce(dl.a, []) AS recent_activity
  FROM users u LEFT JOIN ps ON ps.owner_id = u.id LEFT JOIN ts ON ts.owner_id = u.id LEFT JOIN dl ON dl.owner_id = u.id
