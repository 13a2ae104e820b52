-- Tasks per month created at or after 2024-01-01 (as of minus 12 months), done now.
SELECT strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, count(*)::BIGINT AS tasks_created,
       count(*) FILTER (WHERE status = 'done')::BIGINT AS tasks_completed
  FROM tasks WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1
