SELECT line_id AS seq, line FROM person_doc_lines
