-- Lock flag, minutes until unlock and display state per account as of 2025-01-01.
WITH u AS (SELECT id, try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') AS lu, coalesce(failed_login_attempts, 0) AS f FROM users)
SELECT id,
       coalesce(lu > TIMESTAMP '2025-01-01 00:00:00', false) AS is_locked,
       CASE WHEN lu > TIMESTAMP '2025-01-01 00:00:00' THEN CAST(ceil((epoch_us(lu) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 60000000.0) AS INTEGER) END AS minutes_left,
       CASE WHEN lu > TIMESTAMP '2025-01-01 00:00:00' THEN 'locked' WHEN f > 0 THEN 'warning' ELSE 'active' END AS state,
       CAST(f AS INTEGER) AS failed_login_attempts
  FROM u
