-- Distinct requests counted by the API rate limit.
SELECT DISTINCT seq, ts_ms, ip, url FROM requests WHERE starts_with(url, '/api') AND NOT regexp_matches(url, '\.(css|js|png|jpg|jpeg|gif|ico|svg)$')
