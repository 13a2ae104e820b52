-- The administrator's overview in one row.
WITH s AS (SELECT p.id, p.owner_id,
        CASE WHEN coalesce(r.not_done, 0) > 0 THEN 'in_progress'
             WHEN coalesce(r.total, 0) > 0 THEN 'completed' ELSE 'no_tasks' END AS status
   FROM projects p
   LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (WHERE status <> 'done') AS not_done
                FROM tasks GROUP BY project_id) r ON r.project_id = p.id),
d AS (SELECT strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date, count(*)::BIGINT AS count FROM tasks
       WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY 1 ORDER BY 1 DESC LIMIT 30)
SELECT (SELECT count(*) FROM users)::BIGINT AS users_total,
       (SELECT count(*) FROM users WHERE role = 'admin')::BIGINT AS users_admins,
       (SELECT count(*) FROM users WHERE try_strptime(locked_until, '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2025-01-01 00:00:00')::BIGINT AS users_locked,
       (SELECT count(*) FROM users WHERE role IS DISTINCT FROM 'admin')::BIGINT AS users_regular,
       (SELECT count(*) FROM s)::BIGINT AS projects_total,
       (SELECT count(*) FROM s WHERE status = 'completed')::BIGINT AS projects_completed,
       (SELECT count(*) FROM s WHERE status = 'in_progress')::BIGINT AS projects_in_progress,
       (SELECT count(*) FROM s WHERE status = 'no_tasks')::BIGINT AS projects_no_tasks,
       (SELECT count(*) FROM tasks)::BIGINT AS tasks_total,
       (SELECT count(*) FROM tasks WHERE status = 'todo')::BIGINT AS tasks_todo,
       (SELECT count(*) FROM tasks WHERE status = 'in_progress')::BIGINT AS tasks_in_progress,
       (SELECT count(*) FROM tasks WHERE status = 'done')::BIGINT AS tasks_done,
       coalesce((SELECT list({'date': date, 'count': count} ORDER BY date DESC) FROM d), []) AS recent_activity
