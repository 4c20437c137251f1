WITH RECURSIVE
edges AS (SELECT DISTINCT lower(trim(user_name, ' ')) AS a, lower(trim(role_name, ' ')) AS b FROM role_members
          WHERE user_name IS NOT NULL AND role_name IS NOT NULL),
statements AS (
  SELECT lower(trim(principal, ' ')) AS principal, lower(trim(scope, ' ')) AS scope,
    CASE WHEN lower(trim(scope, ' ')) = 'database' THEN '' ELSE lower(trim(target, ' ')) END AS target,
    max(seq) AS seq, arg_max(upper(trim(action, ' ')), seq) AS action
  FROM access_grants WHERE upper(trim(permission, ' ')) = 'SELECT' GROUP BY ALL),
acts AS (SELECT DISTINCT principal AS p, principal AS actor FROM statements WHERE action = 'REVOKE'
         UNION SELECT acts.p, edges.b FROM acts JOIN edges ON acts.actor = edges.a),
hits AS (
  SELECT r.seq, r.principal, r.scope, r.target, g.seq AS grant_seq, g.principal AS grant_principal, g.scope AS grant_scope, g.action
  FROM statements r JOIN acts ON acts.p = r.principal JOIN statements g ON g.principal = acts.actor
  WHERE r.action = 'REVOKE' AND r.target IS NOT NULL AND g.action IN ('GRANT', 'DENY')
    AND (g.scope = 'database' OR (g.scope = r.scope AND g.target = r.target)
      OR (g.scope = 'schema' AND r.scope = 'object' AND g.target = split_part(r.target, '.', 1))))
SELECT seq, principal, scope, nullif(target, '') AS target, grant_seq, grant_principal, grant_scope
FROM hits WHERE action = 'GRANT' AND seq NOT IN (SELECT seq FROM hits WHERE action = 'DENY')
