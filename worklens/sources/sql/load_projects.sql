-- Typed projects: creation text read as UTC.
SELECT id, name, description, owner_id,
       CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM projects
