-- Per address: requests, API requests, refused origins, logins, failures, accounts tried, first and last time.
WITH r AS (SELECT DISTINCT * FROM requests), l AS (SELECT DISTINCT * FROM login_attempts),
ra AS (SELECT ip, count(*) AS requests, count(*) FILTER (WHERE starts_with(url, '/api')) AS api_requests,
              count(*) FILTER (WHERE origin IS NOT NULL AND origin <> '' AND NOT regexp_matches(origin, '^https?://(localhost|127\.0\.0\.1|192\.168\.[0-9]+\.[0-9]+|10\.[0-9]+\.[0-9]+\.[0-9]+|172\.(1[6-9]|2[0-9]|3[01])\.[0-9]+\.[0-9]+)(:[0-9]+)?$')) AS foreign_origin,
              min(ts_ms) AS f, max(ts_ms) AS t FROM r GROUP BY ip),
la AS (SELECT ip, count(*) FILTER (WHERE kind = 'login') AS logins,
              count(*) FILTER (WHERE kind = 'login' AND NOT coalesce(password_ok, false)) AS failed_logins,
              count(DISTINCT CASE WHEN kind = 'login' THEN lower(regexp_replace(email, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g')) END) AS emails_tried,
              min(ts_ms) AS f, max(ts_ms) AS t FROM l GROUP BY ip)
SELECT coalesce(ra.ip, la.ip) AS ip, coalesce(ra.requests, 0)::BIGINT AS requests, coalesce(api_requests, 0)::BIGINT AS api_requests,
       coalesce(foreign_origin, 0)::BIGINT AS foreign_origin, coalesce(logins, 0)::BIGINT AS logins,
       coalesce(failed_logins, 0)::BIGINT AS failed_logins, coalesce(emails_tried, 0)::BIGINT AS emails_tried,
       least(ra.f, la.f)::BIGINT AS first_ms, greatest(ra.t, la.t)::BIGINT AS last_ms
  FROM ra FULL OUTER JOIN la ON ra.ip = la.ip
