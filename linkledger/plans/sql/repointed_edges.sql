WITH v AS (
  SELECT row_key, ts, decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS to_key,
         row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) AS version
  FROM officer_cells WHERE family = 'relationships' AND qualifier = 'to_key'
)
SELECT c.row_key, p.to_key AS previous_to, c.to_key AS current_to, c.ts::BIGINT AS changed_ts
FROM v c JOIN v p ON c.row_key = p.row_key AND c.version = 1 AND p.version = 2
WHERE c.to_key IS DISTINCT FROM p.to_key
