SELECT count(*)::BIGINT AS cnt FROM enterprise_data
