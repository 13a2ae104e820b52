-- Every account's own projects, their tasks and tasks to do.
SELECT u.id AS owner_id,
       (SELECT count(*) FROM projects p WHERE p.owner_id = u.id)::BIGINT AS projects,
       (SELECT count(*) FROM tasks t JOIN projects p ON p.id = t.project_id WHERE p.owner_id = u.id)::BIGINT AS tasks,
       (SELECT count(*) FROM tasks t JOIN projects p ON p.id = t.project_id
         WHERE p.owner_id = u.id AND t.status = 'todo')::BIGINT AS todo
  FROM users u
