-- The distinct requests of the API and of the administration panel.
SELECT 'api_requests' AS source_log, request_id, received_at, tenant_id, user_id, permissions, command, subject_id,
       privacy_args AS a
FROM api_requests
UNION
SELECT 'admin_requests', request_id, received_at, tenant_id, user_id, permissions, command, subject_id, privacy_args
FROM admin_requests
