-- Broken request rules of every task change, in rule order.
SELECT seq, len(e) = 0 AS is_valid, e AS errors FROM (
  SELECT seq, list_filter([
    CASE WHEN op NOT IN ('insert', 'update', 'set_status', 'delete') THEN 'bad_op' END,
    CASE WHEN op <> 'insert' AND id IS NULL THEN 'bad_id' END,
    CASE WHEN op = 'insert' AND NOT coalesce(regexp_matches(project_id, '^[+-]?[0-9]+$'), false) THEN 'bad_project_id' END,
    CASE WHEN (op = 'insert' AND (title IS NULL OR length(title) < 2))
           OR (op = 'update' AND title IS NOT NULL AND length(title) < 2) THEN 'title_too_short' END,
    CASE WHEN (op IN ('insert', 'update') AND status IS NOT NULL AND status NOT IN ('todo', 'in_progress', 'done'))
           OR (op = 'set_status' AND (status IS NULL OR status NOT IN ('todo', 'in_progress', 'done'))) THEN 'bad_status' END,
    CASE WHEN op IN ('insert', 'update') AND due_date IS NOT NULL AND (CASE WHEN regexp_matches(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN CAST(try_cast(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) || ' ' || CASE WHEN regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) = '' THEN '00:00' ELSE regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) END || ':' || CASE WHEN regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) = '' THEN '00' ELSE regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) END || '.' || rpad(substr(regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 7), 1, 3), 3, '0') || CASE WHEN regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(due_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) END AS TIMESTAMPTZ) AS TIMESTAMP) END) IS NULL THEN 'bad_due_date' END
  ], lambda x: x IS NOT NULL) AS e FROM task_changes)
