-- Workload per account: projects, tasks, done, to do, in progress.
SELECT u.id AS user_id,
       (SELECT count(*) FROM projects p WHERE p.owner_id = u.id)::BIGINT AS project_count,
       count(t.id)::BIGINT AS task_count,
       count(t.id) FILTER (WHERE t.status = 'done')::BIGINT AS completed_tasks,
       count(t.id) FILTER (WHERE t.status = 'todo')::BIGINT AS pending_tasks,
       count(t.id) FILTER (WHERE t.status = 'in_progress')::BIGINT AS in_progress_tasks
  FROM users u LEFT JOIN projects p ON p.owner_id = u.id LEFT JOIN tasks t ON t.project_id = p.id
 GROUP BY u.id
