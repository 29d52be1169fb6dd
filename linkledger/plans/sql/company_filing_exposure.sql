WITH rows AS (
  SELECT 'plaintiff' AS role, company_name, parties, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS role, company_name, parties, (CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_strptime(substr(filing_date, 1, 10), '%Y-%m-%d')::DATE END) AS stat_date FROM defendant_filings
), kept AS (
  SELECT * FROM rows WHERE stat_date > DATE '2018-04-06'
), named AS (
  SELECT company_name AS name,
         count(*) FILTER (WHERE role = 'plaintiff') AS p,
         count(*) FILTER (WHERE role = 'defendant') AS d
  FROM kept WHERE company_name IS NOT NULL GROUP BY company_name
), mentioned AS (
  SELECT name, count(*) AS o
  FROM (SELECT unnest(string_split(parties, '; ')) AS name FROM kept) WHERE name <> '' GROUP BY name
), per_name AS (
  SELECT coalesce(n.name, m.name) AS name, coalesce(n.p, 0) AS p, coalesce(n.d, 0) AS d, coalesce(m.o, 0) AS o
  FROM named n FULL OUTER JOIN mentioned m ON n.name = m.name
)
SELECT e.company_id, e.name, p::BIGINT AS as_plaintiff, d::BIGINT AS as_defendant, o::BIGINT AS as_party,
       (p + d + o)::BIGINT AS total
FROM enterprise_data e JOIN per_name USING (name)
