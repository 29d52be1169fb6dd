WITH edges AS (
  SELECT row_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'object_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS object_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'from_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS from_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'to_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS to_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'role')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS role
  FROM officer_cells GROUP BY row_key
  HAVING count(*) FILTER (WHERE family = 'relationships' AND qualifier IN ('object_key', 'from_key', 'to_key')) > 0
)
SELECT to_key AS company, string_agg(DISTINCT from_key, ',' ORDER BY from_key) AS officers,
       count(DISTINCT from_key)::BIGINT AS n_officers
FROM edges WHERE from_key IS NOT NULL AND to_key IS NOT NULL GROUP BY to_key
