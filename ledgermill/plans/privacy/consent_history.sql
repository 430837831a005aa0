WITH described AS (
    SELECT *, is_given AND withdrawn_at IS NULL AND (expires_at IS NULL OR expires_at >= TIMESTAMP '2024-01-31')
               AS is_active,
           CASE WHEN json_valid(data_categories) THEN data_categories::JSON END AS listed
    FROM consents
)
SELECT consent_id, tenant_id, subject_id,
       row_number() OVER (subject ORDER BY created_at DESC, consent_id DESC) AS history_no, purpose, is_active,
       if(json_type(listed) = 'ARRAY', coalesce(array_to_string(listed ->> '$[*]', ','), ''), NULL) AS categories,
       count(*) OVER subject AS total_consents, count(*) FILTER (is_active) OVER subject AS active_consents
FROM described WINDOW subject AS (PARTITION BY tenant_id, subject_id)
