-- Listed projects (owner exists), all tasks and tasks to do.
SELECT (SELECT count(*) FROM projects WHERE owner_id IN (SELECT id FROM users))::BIGINT AS projects,
       (SELECT count(*) FROM tasks)::BIGINT AS tasks,
       (SELECT count(*) FROM tasks WHERE status = 'todo')::BIGINT AS todo
