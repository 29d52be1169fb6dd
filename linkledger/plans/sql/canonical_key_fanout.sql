WITH pairs AS (
  SELECT row_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'objects' AND qualifier = 'object_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS object_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'objects' AND qualifier = 'from_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS from_key
  FROM company_cells GROUP BY row_key
)
SELECT object_key, count(*)::BIGINT AS records, count(DISTINCT from_key)::BIGINT AS sources
FROM pairs WHERE object_key IS NOT NULL GROUP BY object_key
