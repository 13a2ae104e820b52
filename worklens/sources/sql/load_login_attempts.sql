-- Distinct login rows with event time, day and canonical e-mail.
SELECT seq, make_timestamp(ts_ms * 1000) AS ts, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS day, email,
       CASE WHEN coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false) THEN CASE WHEN split_part(lower(email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(email), '@', 1), '+', 1) || '@' || split_part(lower(email), '@', 2) WHEN split_part(lower(email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(email) END END AS canonical_email, coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false) AS email_valid,
       ip, kind, password_ok
  FROM (SELECT DISTINCT * FROM login_attempts)
