-- Distinct requests and addresses per day and API route.
WITH r AS (SELECT DISTINCT seq, ts_ms, ip, lower(regexp_replace(split_part(url, '?', 1), '/$', '')) AS path FROM requests)
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day,
       CASE WHEN path IN ('/api/auth/health', '/api/auth/register', '/api/auth/login', '/api/auth/create-first-admin', '/api/projects',
                          '/api/tasks', '/api/users', '/api/stats/overview', '/api/stats/charts') THEN path
            WHEN regexp_full_match(path, '/api/auth/promote/[^/]+') THEN '/api/auth/promote/:id'
            WHEN regexp_full_match(path, '/api/tasks/[^/]+/status') THEN '/api/tasks/:id/status'
            WHEN regexp_full_match(path, '/api/users/[^/]+/unlock') THEN '/api/users/:id/unlock'
            WHEN regexp_full_match(path, '/api/projects/[^/]+') THEN '/api/projects/:id'
            WHEN regexp_full_match(path, '/api/tasks/[^/]+') THEN '/api/tasks/:id'
            WHEN regexp_full_match(path, '/api/users/[^/]+') THEN '/api/users/:id'
            ELSE 'other' END AS route, count(*) AS requests, count(DISTINCT ip) AS clients
FROM r GROUP BY ALL
