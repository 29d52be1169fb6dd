SELECT row_key, family, qualifier, max(ts)::BIGINT AS ts, arg_max(value, ts) AS value
FROM officer_cells WHERE family = 'relationships' GROUP BY row_key, family, qualifier
