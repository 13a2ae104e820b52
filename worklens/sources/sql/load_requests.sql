-- Distinct request rows with event time, day and the metering flag.
SELECT seq, make_timestamp(ts_ms * 1000) AS ts, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS day, ip, url, origin,
       coalesce(starts_with(url, '/api') AND NOT regexp_matches(url, '\.(css|js|png|jpg|jpeg|gif|ico|svg)$'), false) AS metered
  FROM (SELECT DISTINCT * FROM requests)
