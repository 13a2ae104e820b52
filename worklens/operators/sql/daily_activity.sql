-- Tasks per day created at or after 2024-12-02 (as of minus 30 days), 30 newest days.
SELECT strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date, count(*)::BIGINT AS count
  FROM tasks WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-12-02 00:00:00'
 GROUP BY 1 ORDER BY 1 DESC LIMIT 30
