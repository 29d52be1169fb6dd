WITH RECURSIVE raw AS (
  SELECT line_id AS seq, src_file, line,
         CASE WHEN json_valid(line) THEN json_type(line) END AS t
  FROM person_doc_lines
), objs AS (
  SELECT *,
         CASE WHEN t = 'OBJECT' THEN len(json_keys(line)) = len(list_distinct(json_keys(line))) ELSE false END AS is_obj
  FROM raw
), keyed AS (
  SELECT *,
         CASE WHEN is_obj THEN json_type(line, '$._key') END AS key_type
  FROM objs
), parsed AS (
  SELECT seq, src_file, line, is_obj,
         CASE WHEN NOT is_obj THEN 'malformed'
              WHEN key_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'accepted'
              ELSE 'missing_key' END AS status,
         CASE WHEN is_obj AND key_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN json_extract_string(line, '$._key') END AS id,
         coalesce(is_obj AND key_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), false) AS numeric_key,
         CASE WHEN is_obj THEN len(json_keys(line)) END AS n_fields
  FROM keyed
), versions AS (
  SELECT id, 0 AS src, 0::BIGINT AS seq, doc::JSON AS v FROM stored_docs
  UNION ALL
  SELECT id, 1 AS src, seq, line::JSON AS v FROM parsed WHERE status = 'accepted'
), nodes(id, src, seq, path, v) AS (
  SELECT id, src, seq, []::VARCHAR[], v FROM versions
  UNION ALL
  SELECT id, src, seq, list_append(path, key),
         json_extract(v, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
  FROM (SELECT id, src, seq, path, v, unnest(json_keys(v)) AS key FROM nodes WHERE json_type(v) = 'OBJECT')
), barriers AS (
  SELECT id, path, max([src, seq]) AS b FROM nodes WHERE json_type(v) <> 'OBJECT' GROUP BY id, path
), survivors AS (
  SELECT n.* FROM nodes n
  WHERE NOT EXISTS (
    SELECT 1 FROM barriers b
    WHERE b.id = n.id AND len(b.path) < len(n.path) AND n.path[1:len(b.path)] = b.path AND [n.src, n.seq] <= b.b
  )
), winners AS (
  SELECT id, path, arg_max(v, [src, seq]) AS v FROM survivors GROUP BY id, path
), lvl10 AS (
  SELECT id, path, v FROM winners WHERE len(path) = 10
), lvl9 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl10 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 9
), lvl8 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl9 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 8
), lvl7 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl8 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 7
), lvl6 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl7 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 6
), lvl5 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl6 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 5
), lvl4 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl5 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 4
), lvl3 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl4 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 3
), lvl2 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl3 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 2
), lvl1 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl2 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 1
), lvl0 AS (
  SELECT w.id, w.path,
         CASE WHEN json_type(w.v) = 'OBJECT' THEN coalesce(c.obj, '{}'::JSON) ELSE w.v END AS v
  FROM winners w
  LEFT JOIN (
    SELECT id, path[1:len(path) - 1] AS parent, json_group_object(path[len(path)], v) AS obj
    FROM lvl1 GROUP BY id, path[1:len(path) - 1]
  ) c ON c.id = w.id AND c.parent = w.path
  WHERE len(w.path) = 0
), replaced AS (
  SELECT id, arg_max(line, seq) AS doc FROM parsed WHERE status = 'accepted' GROUP BY id
  UNION ALL
  SELECT id, doc FROM stored_docs WHERE id NOT IN (SELECT id FROM parsed WHERE status = 'accepted')
), sides AS (
  SELECT 'b' AS side, id, doc::JSON AS v FROM stored_docs
  UNION ALL
  SELECT 'a' AS side, id, v FROM lvl0
), tree(side, id, path, v) AS (
  SELECT side, id, []::VARCHAR[], v FROM sides
  UNION ALL
  SELECT side, id, list_append(path, step),
         CASE WHEN starts_with(step, '#') THEN json_extract(v, '$[' || substr(step, 2) || ']')
              ELSE json_extract(v, '/' || replace(replace(substr(step, 2), '~', '~0'), '/', '~1')) END
  FROM (
    SELECT side, id, path, v,
           unnest(CASE WHEN json_type(v) = 'ARRAY' THEN list_transform(range(json_array_length(v)::BIGINT), lambda i: '#' || i::VARCHAR)
                       ELSE list_transform(json_keys(v), lambda k: '.' || k) END) AS step
    FROM tree WHERE json_type(v) IN ('OBJECT', 'ARRAY')
  )
), leaves AS (
  SELECT side, id,
         to_json(path)::VARCHAR || ' ' || CASE json_type(v)
           WHEN 'OBJECT' THEN '{}' WHEN 'ARRAY' THEN '[]' WHEN 'NULL' THEN 'null'
           WHEN 'BOOLEAN' THEN 'b' || v::VARCHAR
           WHEN 'VARCHAR' THEN 's' || json_extract_string(v, '$')
           ELSE 'n' || (v::VARCHAR)::DOUBLE::VARCHAR END AS leaf
  FROM tree
  WHERE json_type(v) NOT IN ('OBJECT', 'ARRAY')
     OR (json_type(v) = 'OBJECT' AND len(json_keys(v)) = 0)
     OR (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)
), sigs AS (
  SELECT side, id, list_sort(list(leaf)) AS sig FROM leaves GROUP BY side, id
)
, writes AS (
  SELECT id, count(*) AS n FROM parsed WHERE status = 'accepted' GROUP BY id
)
SELECT a.id,
       CASE WHEN sb.id IS NULL THEN 'inserted' WHEN sb.sig = sa.sig THEN 'unchanged' ELSE 'updated' END AS change,
       coalesce(w.n, 0)::BIGINT AS writes
FROM lvl0 a
JOIN sigs sa ON sa.side = 'a' AND sa.id = a.id
LEFT JOIN sigs sb ON sb.side = 'b' AND sb.id = a.id
LEFT JOIN writes w ON w.id = a.id
UNION ALL
SELECT * FROM (SELECT 'documents nest deeper than 10 levels', NULL, NULL FROM winners WHERE len(path) > 10 LIMIT 1)
