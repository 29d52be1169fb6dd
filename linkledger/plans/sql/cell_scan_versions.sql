SELECT row_key, family, qualifier, ts, value, version FROM (
  SELECT row_key, family, qualifier, ts, value,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC)::INTEGER AS version
  FROM company_cells
) WHERE version <= 2
