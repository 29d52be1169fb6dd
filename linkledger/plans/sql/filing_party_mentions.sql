WITH mentions AS (
  SELECT 'plaintiff' AS role, unnest(string_split(parties, '; ')) AS name FROM plaintiff_filings
  UNION ALL
  SELECT 'defendant' AS role, unnest(string_split(parties, '; ')) AS name FROM defendant_filings
)
SELECT name,
       count(*) FILTER (WHERE role = 'plaintiff')::BIGINT AS in_plaintiff_filings,
       count(*) FILTER (WHERE role = 'defendant')::BIGINT AS in_defendant_filings,
       count(*)::BIGINT AS mentions
FROM mentions WHERE name <> '' GROUP BY name
