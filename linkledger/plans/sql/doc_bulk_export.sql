WITH raw AS (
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
)
SELECT 'update' AS action, id, count(*)::BIGINT AS cnt FROM parsed WHERE status = 'accepted' GROUP BY id
