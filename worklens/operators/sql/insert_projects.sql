-- Outcome and new id of every requested project insert.
WITH d AS (SELECT c.seq, CASE WHEN c.name IS NULL OR length(c.name) < 2 THEN 'invalid' WHEN a.id IS NULL THEN 'forbidden' ELSE 'applied' END AS outcome
             FROM project_changes c LEFT JOIN users a ON a.id = c.actor_id WHERE c.op = 'insert')
SELECT seq, outcome, CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(id), 0) FROM projects) + row_number() OVER (PARTITION BY outcome = 'applied' ORDER BY seq) END::BIGINT AS id FROM d
