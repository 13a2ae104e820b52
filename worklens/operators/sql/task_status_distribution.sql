-- Tasks per raw status.
SELECT status AS label, count(*)::BIGINT AS value FROM tasks GROUP BY status
