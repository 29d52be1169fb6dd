WITH rows AS (
  SELECT 'plaintiff' AS source, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS day, loaded_at::DATE AS load_day FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS source, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS day, loaded_at::DATE AS load_day FROM defendant_filings
)
SELECT source, date_trunc('month', load_day)::DATE AS load_month, count(*)::BIGINT AS late_rows,
       max(load_day - day)::INTEGER AS max_lag_days
FROM rows WHERE day IS NOT NULL AND load_day - day > 90
GROUP BY source, date_trunc('month', load_day)
