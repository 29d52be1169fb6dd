WITH rows AS (
  SELECT 'plaintiff' AS source, case_id FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS source, case_id FROM defendant_filings
)
SELECT source, case_id, count(*)::BIGINT AS copies FROM rows GROUP BY source, case_id HAVING count(*) > 1
