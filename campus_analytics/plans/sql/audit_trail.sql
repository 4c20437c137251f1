SELECT DISTINCT audit_id, event_time, principal, action_group, object_name, succeeded, client_host, statement
FROM audit_log
WHERE action_group IN ('DATABASE_OBJECT_PERMISSION_CHANGE_GROUP', 'FAILED_DATABASE_AUTHENTICATION_GROUP')
