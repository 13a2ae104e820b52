-- Outcome of every requested account update.
WITH j AS (SELECT c.*, a.role AS arole, t.id AS tid,
                  CASE WHEN c.email IS NOT NULL AND coalesce(NOT regexp_matches(c.email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(c.email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false) THEN CASE WHEN split_part(lower(c.email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(c.email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(c.email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(c.email), '@', 1), '+', 1) || '@' || split_part(lower(c.email), '@', 2) WHEN split_part(lower(c.email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(c.email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(c.email) END END AS mb
             FROM user_changes c LEFT JOIN users a ON a.id = c.actor_id LEFT JOIN users t ON t.id = c.id WHERE c.op = 'update'),
held AS (SELECT DISTINCT j.seq FROM j JOIN users u ON CASE WHEN split_part(lower(u.email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(u.email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(u.email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(u.email), '@', 1), '+', 1) || '@' || split_part(lower(u.email), '@', 2) WHEN split_part(lower(u.email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(u.email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(u.email) END = j.mb WHERE u.id <> j.id),
d AS (SELECT j.*,
             CASE WHEN coalesce(arole, '') <> 'admin' THEN 'forbidden'
                  WHEN id IS NULL OR (name IS NOT NULL AND length(name) < 2) OR (email IS NOT NULL AND NOT coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false))
                       OR (role IS NOT NULL AND role NOT IN ('admin', 'user')) THEN 'invalid'
                  WHEN tid IS NULL THEN 'not_found'
                  WHEN id = actor_id AND role IS NOT NULL AND role <> 'admin' THEN 'invalid'
                  WHEN seq IN (SELECT seq FROM held) THEN 'conflict'
                  WHEN coalesce(regexp_replace(name, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'), '') = '' AND email IS NULL AND role IS NULL AND password_hash IS NULL THEN 'invalid'
                  ELSE 'applied' END AS o FROM j),
f AS (SELECT mb, arg_min(id, seq) AS first_id FROM d WHERE o = 'applied' AND mb IS NOT NULL GROUP BY mb)
SELECT d.seq, CASE WHEN d.o = 'applied' AND d.mb IS NOT NULL AND f.first_id <> d.id THEN 'conflict' ELSE d.o END AS outcome, d.id
  FROM d LEFT JOIN f ON f.mb = d.mb
