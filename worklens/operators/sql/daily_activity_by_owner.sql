-- Each account's tasks per day in the trailing 30 days, its 30 newest days.
WITH d AS (
  SELECT owner_id, strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date, count(*)::BIGINT AS count
    FROM (SELECT p.owner_id, t.id, t.status, t.title, t.created_at, p.name AS project_name
   FROM tasks t JOIN projects p ON p.id = t.project_id
  WHERE p.owner_id IN (SELECT id FROM users)) t WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-12-02 00:00:00'
   GROUP BY 1, 2)
SELECT owner_id, date, count FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY date DESC) AS r FROM d) WHERE r <= 30
