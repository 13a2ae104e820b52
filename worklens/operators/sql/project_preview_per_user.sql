-- Each account's first five projects by id.
SELECT owner_id, rank, id, name, created_at FROM (
  SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY id) AS INTEGER) AS rank,
         id, name, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
    FROM projects WHERE owner_id IN (SELECT id FROM users)) WHERE rank <= 5
