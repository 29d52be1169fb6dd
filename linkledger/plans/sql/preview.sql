WITH rows AS (
  SELECT 'plaintiff' AS role, case_id, company_name, filing_date, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS role, case_id, company_name, filing_date, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM defendant_filings
), kept AS (
  SELECT * FROM rows WHERE stat_date > DATE '2018-04-06'
)
SELECT company_name AS name, stat_date, count(*)::BIGINT AS cnt FROM kept GROUP BY company_name, stat_date
ORDER BY name ASC NULLS FIRST, stat_date ASC LIMIT 10
