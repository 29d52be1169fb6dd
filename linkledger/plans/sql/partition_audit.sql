SELECT count(*)::BIGINT AS cnt, p_date, p_hour FROM crm_edges
GROUP BY p_date, p_hour ORDER BY p_date ASC NULLS FIRST, p_hour ASC NULLS FIRST
