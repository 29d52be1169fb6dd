WITH rows AS (
  SELECT 'company_cells' AS source_table, family, qualifier, row_key FROM company_cells
  UNION ALL
  SELECT 'officer_cells' AS source_table, family, qualifier, row_key FROM officer_cells
), per_cell AS (
  SELECT source_table, family, qualifier, row_key, count(*) AS n FROM rows GROUP BY ALL
)
SELECT source_table, family, qualifier, count(*)::BIGINT AS row_keys, sum(n)::BIGINT AS versions,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS multi_version, max(n)::BIGINT AS max_versions
FROM per_cell GROUP BY source_table, family, qualifier
