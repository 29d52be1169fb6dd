WITH rows AS (
  SELECT company_name AS name FROM plaintiff_filings WHERE company_name IS NOT NULL
  UNION ALL
  SELECT company_name AS name FROM defendant_filings WHERE company_name IS NOT NULL
), spellings AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normal_name, name, count(*) AS n FROM rows GROUP BY ALL
)
SELECT normal_name, count(*)::BIGINT AS variants, sum(n)::BIGINT AS n_rows
FROM spellings GROUP BY normal_name HAVING count(*) >= 2
