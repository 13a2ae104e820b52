-- Outcome and id of every first-administrator request.
WITH d AS (SELECT seq,
             CASE WHEN (SELECT count(*) FROM users WHERE role = 'admin') > 0 THEN 'conflict'
                  WHEN name IS NULL OR name = '' OR email IS NULL OR email = '' OR password_hash IS NULL OR password_hash = ''
                       OR NOT coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false) THEN 'invalid'
                  WHEN CASE WHEN split_part(lower(email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(email), '@', 1), '+', 1) || '@' || split_part(lower(email), '@', 2) WHEN split_part(lower(email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(email) END IN (SELECT CASE WHEN split_part(lower(email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(email), '@', 1), '+', 1) || '@' || split_part(lower(email), '@', 2) WHEN split_part(lower(email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(email) END FROM users) THEN 'conflict' ELSE 'applied' END AS o
             FROM user_changes WHERE op = 'first_admin'),
w AS (SELECT seq, CASE WHEN o = 'applied' AND seq <> (SELECT min(seq) FROM d WHERE o = 'applied') THEN 'conflict' ELSE o END AS outcome FROM d)
SELECT seq, outcome, CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (PARTITION BY outcome = 'applied' ORDER BY seq) END::BIGINT AS id FROM w
