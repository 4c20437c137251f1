WITH RECURSIVE e AS (
  SELECT DISTINCT lower(trim(user_name, ' ')) AS u, lower(trim(role_name, ' ')) AS r FROM role_members),
walk(u, r, depth) AS (
  SELECT u, r, 1 FROM e
  UNION
  SELECT w.u, e.r, w.depth + 1 FROM walk w JOIN e ON e.u = w.r WHERE w.depth < 64)
SELECT u AS user_name, r AS role_name, min(depth)::BIGINT AS depth FROM walk WHERE u <> r GROUP BY 1, 2
