-- Account counts as of 2025-01-01: total, admins, locked, regular.
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE role = 'admin')::BIGINT AS admins,
       count(*) FILTER (WHERE try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2025-01-01 00:00:00')::BIGINT AS locked,
       (count(*) - count(*) FILTER (WHERE role = 'admin'))::BIGINT AS regular
  FROM users
