-- Requested task inserts as stored: typed, trimmed, defaulted.
SELECT seq, CASE WHEN regexp_matches(project_id, '^[+-]?[0-9]+$') THEN try_cast(project_id AS BIGINT) END AS project_id, regexp_replace(title, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS title,
       coalesce(regexp_replace(description, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'), '') AS description, coalesce(status, 'todo') AS status,
       CASE WHEN regexp_matches(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN CAST(try_cast(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) || ' ' || CASE WHEN regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) = '' THEN '00:00' ELSE regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) END || ':' || CASE WHEN regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) = '' THEN '00' ELSE regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) END || '.' || rpad(substr(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 7), 1, 3), 3, '0') || CASE WHEN regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) END AS TIMESTAMPTZ) AS TIMESTAMP) END AS due_date
  FROM task_changes WHERE op = 'insert'
