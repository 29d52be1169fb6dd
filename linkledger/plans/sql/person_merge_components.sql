WITH RECURSIVE objs AS (
  SELECT line FROM merge_edge_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
), links AS (
  SELECT json_extract_string(line, '$._from') AS a, json_extract_string(line, '$._to') AS b
  FROM objs
  WHERE json_type(line, '$._from') = 'VARCHAR' AND json_type(line, '$._to') = 'VARCHAR'
), adj AS (
  SELECT a AS x, b AS y FROM links UNION SELECT b AS x, a AS y FROM links
), reach(node, other) AS (
  SELECT x, x FROM adj
  UNION
  SELECT r.node, adj.y FROM reach r JOIN adj ON r.other = adj.x
), comp AS (
  SELECT node, min(other) AS component FROM reach GROUP BY node
)
SELECT node, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM comp
