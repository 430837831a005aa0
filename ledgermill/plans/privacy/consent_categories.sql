WITH listed AS (
    SELECT DISTINCT consent_id, tenant_id, subject_id, purpose,
           is_given AND withdrawn_at IS NULL AND (expires_at IS NULL OR expires_at >= TIMESTAMP '2024-01-31')
               AS is_active,
           unnest(if(json_valid(data_categories), data_categories, '[]') ->> '$[*]') AS data_category
    FROM consents
)
SELECT tenant_id, purpose, data_category, count(*) AS consents, count(*) FILTER (is_active) AS active_consents,
       count(DISTINCT subject_id) FILTER (is_active) AS covered_subjects
FROM listed WHERE data_category IS NOT NULL GROUP BY ALL
