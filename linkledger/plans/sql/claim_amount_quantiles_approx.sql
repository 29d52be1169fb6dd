WITH rows AS (
  SELECT cause, claim_amount FROM plaintiff_filings WHERE claim_amount IS NOT NULL
  UNION ALL
  SELECT cause, claim_amount FROM defendant_filings WHERE claim_amount IS NOT NULL
), ranked AS (
  SELECT cause, claim_amount,
         cume_dist() OVER (PARTITION BY cause ORDER BY claim_amount) AS share,
         count(*) OVER (PARTITION BY cause) AS n
  FROM rows
)
SELECT cause, max(n)::BIGINT AS n,
       min(claim_amount) FILTER (WHERE share >= 0.5) AS p50,
       min(claim_amount) FILTER (WHERE share >= 0.9) AS p90
FROM ranked GROUP BY cause
