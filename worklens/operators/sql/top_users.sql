-- The ten accounts owning the most tasks, zeros excluded, ties to the lower id.
WITH v AS (
  SELECT u.id AS user_id, u.name AS label, count(t.id)::BIGINT AS value
    FROM users u JOIN projects p ON p.owner_id = u.id JOIN tasks t ON t.project_id = p.id
   GROUP BY u.id, u.name)
SELECT CAST(row_number() OVER (ORDER BY value DESC, user_id) AS INTEGER) AS position, user_id, label, value
  FROM v WHERE value > 0 ORDER BY value DESC, user_id LIMIT 10
