-- The project each change names, hidden from actors who may not see it.
SELECT seq, id, decision, CASE WHEN decision = 'ok' THEN name END AS name, CASE WHEN decision = 'ok' THEN description END AS description,
       CASE WHEN decision = 'ok' THEN owner_id END AS owner_id, CASE WHEN decision = 'ok' THEN created_at END AS created_at
FROM (SELECT c.seq, c.id, p.name, p.description, p.owner_id, try_cast(p.created_at AS TIMESTAMP) AS created_at,
             CASE WHEN p.id IS NULL THEN 'not_found'
                  WHEN u.id IS NULL OR (coalesce(u.role, '') <> 'admin' AND coalesce(p.owner_id, -1) <> u.id) THEN 'forbidden' ELSE 'ok' END AS decision
      FROM project_changes c LEFT JOIN projects p ON p.id = c.id LEFT JOIN users u ON u.id = c.actor_id WHERE c.id IS NOT NULL)
