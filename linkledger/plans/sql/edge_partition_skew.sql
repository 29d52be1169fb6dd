WITH parts AS (
  SELECT p_date, p_hour, count(*) AS cnt FROM crm_edges GROUP BY p_date, p_hour
)
SELECT p_date, count(*)::BIGINT AS partitions, sum(cnt)::BIGINT AS total_rows, max(cnt)::BIGINT AS max_rows,
       min(cnt)::BIGINT AS min_rows,
       arg_min(p_hour, (-cnt, p_hour IS NULL, p_hour)) AS hottest_hour
FROM parts GROUP BY p_date
