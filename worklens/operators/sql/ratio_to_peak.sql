-- Monthly created and completed counts over their shared peak (floor 10).
WITH m AS (
  SELECT strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, count(*)::BIGINT AS tasks_created,
         count(*) FILTER (WHERE status = 'done')::BIGINT AS tasks_completed
    FROM tasks WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1),
p AS (SELECT greatest(max(tasks_created), max(tasks_completed), 10)::BIGINT AS peak FROM m)
SELECT month, tasks_created, tasks_completed, peak,
       tasks_created / peak AS created_ratio, tasks_completed / peak AS completed_ratio
  FROM m, p
