SELECT count(*)::BIGINT AS cnt, p_date, p_hour FROM crm_edges GROUP BY p_date, p_hour
