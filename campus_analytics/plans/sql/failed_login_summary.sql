SELECT principal, CAST(event_time AS DATE) AS day, count(DISTINCT audit_id)::BIGINT AS failures
FROM audit_log WHERE action_group = 'FAILED_DATABASE_AUTHENTICATION_GROUP' GROUP BY 1, 2
