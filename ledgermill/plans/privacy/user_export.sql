-- uses: user_directory_replay, requests_of_both_logs
SELECT source_log, request_id, tenant_id, subject_id, coalesce(a.export_format, 'json') AS export_format,
       email, full_name, user_role, is_active, created_at
FROM requests_of_both_logs JOIN user_directory_replay USING (tenant_id, subject_id)
WHERE command = 'export_data' AND coalesce(a.export_format, 'json') IN ('json', 'csv', 'xml')
  AND (user_id = subject_id OR list_contains(permissions, 'kvkk:export_all'))
  AND created_at BETWEEN coalesce(a.date_from, created_at) AND coalesce(a.date_to, created_at)
