WITH rows AS (
  SELECT 'plaintiff' AS role, company_name AS name, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS role, company_name AS name, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM defendant_filings
), kept AS (
  SELECT * FROM rows WHERE stat_date > DATE '2018-04-06'
)
SELECT name, as_plaintiff, as_defendant FROM (
  SELECT name,
         count(*) FILTER (WHERE role = 'plaintiff')::BIGINT AS as_plaintiff,
         count(*) FILTER (WHERE role = 'defendant')::BIGINT AS as_defendant
  FROM kept WHERE name IS NOT NULL GROUP BY name
) WHERE as_plaintiff > 0 AND as_defendant > 0
