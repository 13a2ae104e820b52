-- Typed users: ISO lock and SQL creation text read as UTC, null failures as 0.
SELECT id, name, email, password_hash, role, CAST(coalesce(failed_login_attempts, 0) AS INTEGER) AS failed_login_attempts,
       CASE WHEN regexp_matches(locked_until, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$') THEN try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') END AS locked_until,
       CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM users
