-- Accounts whose canonical mailbox is shared, the earliest flagged.
WITH k AS (
  SELECT id, email, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, CASE WHEN split_part(lower(email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(email), '@', 1), '+', 1) || '@' || split_part(lower(email), '@', 2) WHEN split_part(lower(email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(email) END AS canonical_email
    FROM users
   WHERE email IS NOT NULL AND NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND length(email) - length(replace(email, '@', '')) = 1),
g AS (SELECT canonical_email, count(*) AS n, min((created_at, id)) AS first FROM k GROUP BY 1 HAVING count(*) >= 2)
SELECT k.canonical_email, k.id, k.email, k.created_at, g.n::BIGINT AS group_size, k.id = g.first[2] AS is_first
  FROM k JOIN g USING (canonical_email)
