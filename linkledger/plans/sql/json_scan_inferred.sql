SELECT json_extract_string(line, '$.object_key') AS object_key,
       json_extract_string(line, '$._from') AS _from,
       json_extract_string(line, '$._to') AS _to,
       json_extract_string(line, '$.ctime') AS ctime,
       (line ->> '$.score')::DOUBLE AS score
FROM merge_edge_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
