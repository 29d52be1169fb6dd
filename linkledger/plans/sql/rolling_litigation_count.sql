WITH rows AS (
  SELECT 'plaintiff' AS role, company_name AS name, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS role, company_name AS name, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM defendant_filings
), dated AS (
  SELECT * FROM rows WHERE stat_date IS NOT NULL
), per_day AS (
  SELECT name, stat_date, count(*)::BIGINT AS day_cnt FROM dated WHERE name IS NOT NULL GROUP BY name, stat_date
)
SELECT a.name, a.stat_date, a.day_cnt, sum(b.day_cnt)::BIGINT AS rolling_90
FROM per_day a JOIN per_day b
  ON a.name = b.name AND b.stat_date > a.stat_date - INTERVAL 90 DAY AND b.stat_date <= a.stat_date
GROUP BY a.name, a.stat_date, a.day_cnt
