WITH RECURSIVE
edges AS (SELECT DISTINCT lower(trim(user_name, ' ')) AS a, lower(trim(role_name, ' ')) AS b FROM role_members
          WHERE user_name IS NOT NULL AND role_name IS NOT NULL),
names AS (SELECT lower(trim(user_name, ' ')) AS p FROM role_members UNION SELECT lower(trim(role_name, ' ')) FROM role_members
          UNION SELECT lower(trim(principal, ' ')) FROM access_grants),
acts AS (SELECT p, p AS actor FROM names WHERE p IS NOT NULL UNION SELECT acts.p, edges.b FROM acts JOIN edges ON acts.actor = edges.a),
entries AS (
  SELECT lower(trim(principal, ' ')) AS actor, lower(trim(scope, ' ')) AS scope,
    CASE WHEN lower(trim(scope, ' ')) = 'database' THEN '' ELSE lower(trim(target, ' ')) END AS target,
    arg_max(upper(trim(action, ' ')), seq) AS action
  FROM access_grants WHERE upper(trim(permission, ' ')) = 'SELECT' GROUP BY ALL),
objects AS (SELECT unnest(['academic.students', 'academic.contacts']) AS object_name)
SELECT p AS principal, object_name, bool_or(action = 'GRANT' AND actor = p) AS direct
FROM acts JOIN entries USING (actor) JOIN objects
  ON scope = 'database' OR (scope = 'schema' AND target = 'academic') OR (scope = 'object' AND target = object_name)
GROUP BY ALL HAVING bool_or(action = 'GRANT') AND NOT bool_or(action = 'DENY')
