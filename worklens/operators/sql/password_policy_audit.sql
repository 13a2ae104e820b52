-- Password policy violations of the passwords typed into account forms.
SELECT seq, len(e) = 0 AS is_valid, e AS violations FROM (
  SELECT seq, list_filter([
    CASE WHEN length(password) + length(regexp_replace(password, '[^\x{10000}-\x{10FFFF}]', '', 'g')) < 8 THEN 'too_short' END,
    CASE WHEN NOT regexp_matches(password, '[A-Za-z]') THEN 'no_letter' END,
    CASE WHEN NOT regexp_matches(password, '[0-9]') THEN 'no_digit' END,
    CASE WHEN NOT regexp_matches(password, '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_{|}]') THEN 'no_symbol' END
  ], lambda x: x IS NOT NULL) AS e FROM (SELECT seq, coalesce(password, '') AS password FROM password_candidates))
