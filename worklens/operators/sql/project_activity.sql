-- Each account's projects with task counts, zeros kept, largest first.
WITH v AS (
  SELECT p.owner_id, p.id AS project_id, p.name AS label, count(t.id)::BIGINT AS value
    FROM projects p LEFT JOIN tasks t ON t.project_id = p.id
   WHERE p.owner_id IN (SELECT id FROM users)
   GROUP BY p.owner_id, p.id, p.name)
SELECT owner_id, project_id, label, value,
       CAST(row_number() OVER (PARTITION BY owner_id ORDER BY value DESC, project_id) AS INTEGER) AS position
  FROM v
