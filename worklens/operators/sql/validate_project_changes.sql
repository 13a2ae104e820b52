-- Broken request rules of every project change, in rule order.
SELECT seq, len(e) = 0 AS is_valid, e AS errors FROM (
  SELECT seq, list_filter([
    CASE WHEN op NOT IN ('insert', 'update', 'delete') THEN 'bad_op' END,
    CASE WHEN op IN ('update', 'delete') AND id IS NULL THEN 'bad_id' END,
    CASE WHEN (op = 'insert' AND (name IS NULL OR length(name) < 2))
           OR (op = 'update' AND name IS NOT NULL AND length(name) < 2) THEN 'name_too_short' END
  ], lambda x: x IS NOT NULL) AS e FROM project_changes)
