SELECT 'company_cells' AS source_table, row_key, family, qualifier, ts, lower(hex(value)) AS value_hex,
       decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS repaired
FROM company_cells WHERE try(decode(value)) IS NULL
UNION ALL
SELECT 'officer_cells' AS source_table, row_key, family, qualifier, ts, lower(hex(value)) AS value_hex,
       decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS repaired
FROM officer_cells WHERE try(decode(value)) IS NULL
