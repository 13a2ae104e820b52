-- Admin project listing: projects with an existing owner, newest first.
SELECT row_number() OVER (ORDER BY try_strptime(p.created_at, '%Y-%m-%d %H:%M:%S') DESC, p.id DESC)::BIGINT AS position,
       p.id, p.name, p.description, p.owner_id, u.name AS owner_name, try_strptime(p.created_at, '%Y-%m-%d %H:%M:%S') AS created_at
  FROM projects p JOIN users u ON u.id = p.owner_id
