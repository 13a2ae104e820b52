-- Broken request rules of every account change, in rule order.
SELECT seq, len(e) = 0 AS is_valid, e AS errors FROM (
  SELECT seq, list_filter([
    CASE WHEN op NOT IN ('insert', 'update', 'delete', 'set_role', 'unlock', 'first_admin') THEN 'bad_op' END,
    CASE WHEN op NOT IN ('insert', 'first_admin') AND id IS NULL THEN 'bad_id' END,
    CASE WHEN (op = 'insert' AND (name IS NULL OR length(name) < 2))
           OR (op = 'update' AND name IS NOT NULL AND length(name) < 2)
           OR (op = 'first_admin' AND (name IS NULL OR name = '')) THEN 'bad_name' END,
    CASE WHEN (op IN ('insert', 'first_admin') AND NOT coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false))
           OR (op = 'update' AND email IS NOT NULL AND NOT coalesce(NOT regexp_matches(email, '[\s\x0B\p{Z}\x{FEFF}]') AND regexp_matches(email, '^[^@]+@[^@]+\.\p{L}{2,}$'), false)) THEN 'bad_email' END,
    CASE WHEN op IN ('insert', 'first_admin') AND (password_hash IS NULL OR password_hash = '') THEN 'bad_password' END,
    CASE WHEN (op IN ('insert', 'update') AND role IS NOT NULL AND role NOT IN ('admin', 'user'))
           OR (op = 'set_role' AND (role IS NULL OR role NOT IN ('admin', 'user'))) THEN 'bad_role' END
  ], lambda x: x IS NOT NULL) AS e FROM user_changes)
