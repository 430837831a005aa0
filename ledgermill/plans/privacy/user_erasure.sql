-- uses: user_directory_replay, requests_of_both_logs
WITH covering AS (
    SELECT tenant_id, subject_id, user_id, true AS hit FROM requests_of_both_logs r
    WHERE command = 'erase_data' AND a.confirmed
      AND (coalesce(len(a.table_names), 0) = 0 OR list_contains(a.table_names, 'users'))
      AND NOT EXISTS (
          FROM party_cards c WHERE c.tenant_id = r.tenant_id AND c.subject_id = r.subject_id
              AND legal_basis = 'legal_obligation' AND retention_until > TIMESTAMP '2024-01-31')
    QUALIFY row_number() OVER (PARTITION BY tenant_id, subject_id ORDER BY received_at, request_id, source_log DESC) = 1
)
SELECT tenant_id, subject_id, if(hit, 'anonymized@example.com', email) AS email,
       if(hit, 'anonymized', full_name) AS full_name, user_role, is_active, deleted_at,
       hit IS NOT NULL AS is_anonymized, if(hit, TIMESTAMP '2024-01-31', NULL) AS anonymized_at,
       user_id AS anonymized_by
FROM user_directory_replay LEFT JOIN covering USING (tenant_id, subject_id)
