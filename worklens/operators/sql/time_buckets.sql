-- Creation day and month of every task and its report-window membership.
SELECT id, strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date, strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-12-02 00:00:00' AS in_30_days, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-01-01 00:00:00' AS in_12_months
  FROM tasks
