SELECT row_key, family, qualifier, max(ts)::BIGINT AS ts, arg_max(value, ts) AS value
FROM company_cells GROUP BY row_key, family, qualifier
