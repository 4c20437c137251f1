WITH RECURSIVE t AS (
  SELECT object_id FROM catalog_objects WHERE schema_name = 'academic' AND object_name = 'enrollments'),
e AS (SELECT DISTINCT o.object_id AS x, r.y FROM catalog_objects o, unnest(o.referenced_ids) AS r(y)
      WHERE r.y IN (SELECT object_id FROM catalog_objects)),
walk(x, depth) AS (
  SELECT e.x, 1 FROM e WHERE e.y IN (SELECT object_id FROM t)
  UNION
  SELECT e.x, w.depth + 1 FROM walk w JOIN e ON e.y = w.x WHERE w.depth < 64)
SELECT o.object_id, o.schema_name, o.object_name, min(w.depth)::BIGINT AS depth
FROM walk w JOIN catalog_objects o ON o.object_id = w.x
WHERE w.x NOT IN (SELECT object_id FROM t)
GROUP BY 1, 2, 3
