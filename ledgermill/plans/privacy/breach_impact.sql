-- uses: distinct_requests
SELECT request_id, r.tenant_id, count(audit_id) AS exposed_entries, count(DISTINCT a.subject_id) AS affected_subjects,
       coalesce(string_agg(DISTINCT data_category, ',' ORDER BY data_category), '') AS data_categories,
       received_at + INTERVAL 72 HOUR AS notify_by,
       coalesce(privacy_args.risk_level IN ('high', 'critical'), false) AS must_notify
FROM distinct_requests r
LEFT JOIN audit_log a
    ON a.tenant_id = r.tenant_id AND a.user_id = r.subject_id
    AND created_at BETWEEN coalesce(privacy_args.date_from, '-infinity') AND coalesce(privacy_args.date_to, 'infinity')
WHERE command = 'report_breach' GROUP BY ALL
