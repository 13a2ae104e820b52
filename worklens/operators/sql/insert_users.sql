-- Outcome and new id of every requested account insert; the lowest seq wins a new mailbox.
WITH j AS (SELECT c.*, a.role AS arole, CASE WHEN coalesce(NOT regexp_matches(c.email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(c.email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false) THEN CASE WHEN split_part(lower(c.email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(c.email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(c.email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(c.email), '@', 1), '+', 1) || '@' || split_part(lower(c.email), '@', 2) WHEN split_part(lower(c.email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(c.email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(c.email) END END AS mb
             FROM user_changes c LEFT JOIN users a ON a.id = c.actor_id WHERE c.op = 'insert'),
taken AS (SELECT DISTINCT CASE WHEN split_part(lower(email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(email), '@', 1), '+', 1) || '@' || split_part(lower(email), '@', 2) WHEN split_part(lower(email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(email) END AS mb FROM users),
d AS (SELECT seq, mb,
             CASE WHEN (actor_id IS NOT NULL AND coalesce(arole, '') <> 'admin') OR (role = 'admin' AND coalesce(arole, '') <> 'admin') THEN 'forbidden'
                  WHEN name IS NULL OR length(name) < 2 OR NOT coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false) OR password_hash IS NULL OR password_hash = ''
                       OR (role IS NOT NULL AND role NOT IN ('admin', 'user')) THEN 'invalid'
                  WHEN mb IN (SELECT mb FROM taken) THEN 'conflict' ELSE 'applied' END AS o FROM j),
w AS (SELECT seq, CASE WHEN o = 'applied' AND seq <> min(seq) FILTER (WHERE o = 'applied') OVER (PARTITION BY mb) THEN 'conflict' ELSE o END AS outcome FROM d)
SELECT seq, outcome, CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (PARTITION BY outcome = 'applied' ORDER BY seq) END::BIGINT AS id FROM w
