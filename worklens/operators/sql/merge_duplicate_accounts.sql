-- Accounts merged into the oldest one that reaches the same mailbox, with the projects handed over.
WITH parts AS (
  SELECT id, created_at, lower(email) AS e, split_part(lower(email), '@', 1) AS l, split_part(lower(email), '@', 2) AS d
    FROM users
   WHERE NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND length(email) - length(replace(email, '@', '')) = 1),
k AS (
  SELECT id, created_at,
         CASE WHEN d IN ('gmail.com', 'googlemail.com') THEN replace(split_part(l, '+', 1), '.', '') || '@gmail.com'
              WHEN d IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(l, '+', 1) || '@' || d
              WHEN d = 'yahoo.com' THEN split_part(l, '-', 1) || '@' || d ELSE e END AS box
    FROM parts),
r AS (SELECT id, first_value(id) OVER (PARTITION BY box ORDER BY created_at, id) AS kept_id FROM k)
SELECT r.id, r.kept_id, (SELECT count(*) FROM projects p WHERE p.owner_id = r.id)::BIGINT AS projects_moved
  FROM r WHERE r.id <> r.kept_id
