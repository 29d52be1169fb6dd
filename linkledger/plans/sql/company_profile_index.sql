WITH edges AS (
  SELECT row_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'object_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS object_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'from_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS from_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'to_key')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS to_key,
         decode(unhex(replace(regexp_replace(regexp_replace(hex(arg_max(value, ts) FILTER (WHERE family = 'relationships' AND qualifier = 'role')), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})', '\1|\2;', 'g'), '\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', ''))) AS role
  FROM officer_cells GROUP BY row_key
  HAVING count(*) FILTER (WHERE family = 'relationships' AND qualifier IN ('object_key', 'from_key', 'to_key')) > 0
), officers AS (
  SELECT to_key AS id, to_json(list({'person': from_key, 'role': role} ORDER BY from_key, role NULLS FIRST)) AS officers
  FROM (SELECT DISTINCT to_key, from_key, role FROM edges WHERE from_key IS NOT NULL AND to_key IS NOT NULL)
  GROUP BY to_key
), recent AS (
  SELECT company_name AS name, count(*) FILTER (WHERE plaintiff) AS p, count(*) FILTER (WHERE NOT plaintiff) AS d
  FROM (SELECT company_name, filing_date, true AS plaintiff FROM plaintiff_filings
        UNION ALL SELECT company_name, filing_date, false FROM defendant_filings)
  WHERE regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
    AND try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE > DATE '2018-04-06'
  GROUP BY company_name
)
SELECT 'Company/' || company_id AS id, json_object(
  '_key', 'Company/' || company_id, 'name', e.name, 'credit_code', credit_code, 'province', province, 'status', status,
  'reg_date', strftime(reg_date, '%Y-%m-%d'), 'reg_capital', reg_capital, 'legal_person', legal_person,
  'officers', coalesce(officers, '[]'::JSON), 'as_plaintiff', coalesce(p, 0), 'as_defendant', coalesce(d, 0))::VARCHAR AS doc
FROM enterprise_data e LEFT JOIN officers ON officers.id = 'Company/' || company_id LEFT JOIN recent ON recent.name = e.name
