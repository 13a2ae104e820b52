-- All tasks by status in one zero-filled row.
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status = 'todo')::BIGINT AS todo,
       count(*) FILTER (WHERE status = 'in_progress')::BIGINT AS in_progress,
       count(*) FILTER (WHERE status = 'done')::BIGINT AS done
  FROM tasks
