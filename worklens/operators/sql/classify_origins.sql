-- Every distinct request's origin and whether the cross-origin rule allows it.
SELECT DISTINCT seq, origin, CASE WHEN origin IS NULL OR origin = '' THEN true ELSE regexp_matches(origin, '^https?://(localhost|127\.0\.0\.1|192\.168\.[0-9]+\.[0-9]+|10\.[0-9]+\.[0-9]+\.[0-9]+|172\.(1[6-9]|2[0-9]|3[01])\.[0-9]+\.[0-9]+)(:[0-9]+)?$') END AS allowed
  FROM requests
