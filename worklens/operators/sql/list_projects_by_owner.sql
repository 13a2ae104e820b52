-- Every account's projects, newest first per owner.
SELECT p.owner_id,
       row_number() OVER (PARTITION BY p.owner_id ORDER BY try_strptime(p.created_at, '%Y-%m-%d %H:%M:%S') DESC, p.id DESC)::BIGINT AS position,
       p.id, p.name, p.description, try_strptime(p.created_at, '%Y-%m-%d %H:%M:%S') AS created_at
  FROM projects p WHERE p.owner_id IN (SELECT id FROM users)
