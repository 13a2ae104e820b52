-- Admin user directory with counts, lock flag and ISO times; no password hash.
WITH pc AS (SELECT owner_id, count(*) AS n FROM projects GROUP BY 1),
     tc AS (SELECT p.owner_id, count(*) AS n FROM tasks t JOIN projects p ON p.id = t.project_id GROUP BY 1)
SELECT row_number() OVER (ORDER BY try_strptime(u.created_at, '%Y-%m-%d %H:%M:%S') DESC, u.id DESC)::BIGINT AS position,
       u.id, u.name, u.email, u.role,
       CAST(coalesce(u.failed_login_attempts, 0) AS INTEGER) AS failed_login_attempts,
       strftime(try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%dT%H:%M:%S.%gZ') AS locked_until,
       strftime(try_strptime(u.created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%dT%H:%M:%S.000Z') AS created_at,
       coalesce(pc.n, 0)::BIGINT AS project_count, coalesce(tc.n, 0)::BIGINT AS task_count,
       coalesce(try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2025-01-01 00:00:00', false) AS is_locked
  FROM users u LEFT JOIN pc ON pc.owner_id = u.id LEFT JOIN tc ON tc.owner_id = u.id
