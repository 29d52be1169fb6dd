WITH rows AS (
  SELECT 'plaintiff' AS source, CASE WHEN filing_date IS NULL THEN 'null'
            WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'day'
            WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?') AND try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'day_time'
            ELSE 'other' END AS form, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS day FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS source, CASE WHEN filing_date IS NULL THEN 'null'
            WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'day'
            WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?') AND try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'day_time'
            ELSE 'other' END AS form, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS day FROM defendant_filings
)
SELECT source, form, count(*)::BIGINT AS cnt, count(*) FILTER (WHERE day > DATE '2018-07-05')::BIGINT AS after_as_of
FROM rows GROUP BY source, form
