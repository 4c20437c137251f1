WITH a AS (SELECT DISTINCT audit_id, event_time, logged_at, principal, action_group FROM audit_log),
r AS (SELECT *, max(event_time) OVER (ORDER BY logged_at, audit_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM a)
SELECT date_trunc('hour', event_time) AS window_start, principal, count(*)::BIGINT AS failures
FROM r
WHERE action_group = 'FAILED_DATABASE_AUTHENTICATION_GROUP'
  AND (prior IS NULL OR event_time >= prior - INTERVAL 4 DAY)
GROUP BY 1, 2
