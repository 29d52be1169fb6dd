SELECT 'plaintiff_filings' AS table_name, count(*)::BIGINT AS cnt FROM plaintiff_filings
UNION ALL SELECT 'defendant_filings', count(*) FROM defendant_filings
UNION ALL SELECT 'company_cells', count(*) FROM company_cells
UNION ALL SELECT 'officer_cells', count(*) FROM officer_cells
UNION ALL SELECT 'person_doc_lines', count(*) FROM person_doc_lines
UNION ALL SELECT 'stored_docs', count(*) FROM stored_docs
UNION ALL SELECT 'merge_edge_lines', count(*) FROM merge_edge_lines
UNION ALL SELECT 'crm_edges', count(*) FROM crm_edges
UNION ALL SELECT 'enterprise_data', count(*) FROM enterprise_data
