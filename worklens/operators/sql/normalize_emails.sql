-- Every account's address under the directory rule, canonicalised; null when invalid.
WITH p AS (SELECT id, email, split_part(email, '@', 1) AS local, split_part(email, '@', 2) AS domain FROM users),
v AS (SELECT id, email, coalesce(
        NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]')
        AND length(email) - length(replace(email, '@', '')) = 1
        AND length(local) BETWEEN 1 AND 64
        AND NOT starts_with(local, '.') AND NOT ends_with(local, '.') AND strpos(local, '..') = 0
        AND regexp_matches(domain, '^([\p{L}\p{N}]([\p{L}\p{N}-]*[\p{L}\p{N}])?\.)+\p{L}{2,}$'), false) AS is_valid
      FROM p)
SELECT id, CASE WHEN is_valid THEN CASE WHEN split_part(lower(email), '@', 2) IN ('gmail.com', 'googlemail.com') THEN replace(split_part(split_part(lower(email), '@', 1), '+', 1), '.', '') || '@gmail.com' WHEN split_part(lower(email), '@', 2) IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com') THEN split_part(split_part(lower(email), '@', 1), '+', 1) || '@' || split_part(lower(email), '@', 2) WHEN split_part(lower(email), '@', 2) = 'yahoo.com' THEN split_part(split_part(lower(email), '@', 1), '-', 1) || '@yahoo.com' ELSE lower(email) END END AS email, is_valid FROM v
