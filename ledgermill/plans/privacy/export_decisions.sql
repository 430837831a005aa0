-- Each export request with its arguments and outcome.
-- uses: distinct_requests
SELECT request_id, tenant_id, subject_id, privacy_args.date_from, privacy_args.date_to, privacy_args.include_audit,
       coalesce(privacy_args.export_format, 'json') AS export_format,
       CASE WHEN tenant_id IS NULL OR subject_id IS NULL OR export_format NOT IN ('json', 'csv', 'xml') THEN 'invalid'
            WHEN user_id = subject_id OR list_contains(permissions, 'kvkk:export_all') THEN 'exported'
            ELSE 'forbidden' END AS outcome
FROM distinct_requests WHERE command = 'export_data'
