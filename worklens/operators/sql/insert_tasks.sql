-- Outcome and new id of every requested task insert.
WITH d AS (
  SELECT c.seq,
         CASE WHEN NOT coalesce(regexp_matches(c.project_id, '^[+-]?[0-9]+$'), false) OR c.title IS NULL OR length(c.title) < 2
                   OR (c.status IS NOT NULL AND c.status NOT IN ('todo', 'in_progress', 'done')) OR (c.due_date IS NOT NULL AND (CASE WHEN regexp_matches(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN CAST(try_cast(regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) || ' ' || CASE WHEN regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) = '' THEN '00:00' ELSE regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) END || ':' || CASE WHEN regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) = '' THEN '00' ELSE regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) END || '.' || rpad(substr(regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 7), 1, 3), 3, '0') || CASE WHEN regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(c.due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) END AS TIMESTAMPTZ) AS TIMESTAMP) END) IS NULL) THEN 'invalid'
              WHEN p.id IS NULL OR a.id IS NULL OR NOT (a.role = 'admin' OR p.owner_id = c.actor_id) THEN 'forbidden' ELSE 'applied' END AS outcome
    FROM task_changes c LEFT JOIN users a ON a.id = c.actor_id
    LEFT JOIN projects p ON p.id = CASE WHEN regexp_matches(c.project_id, '^[+-]?[0-9]+$') THEN try_cast(c.project_id AS BIGINT) END WHERE c.op = 'insert')
SELECT seq, outcome, CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(id), 0) FROM tasks) + row_number() OVER (PARTITION BY outcome = 'applied' ORDER BY seq) END::BIGINT AS id FROM d
