-- uses: user_directory_replay
WITH tried AS (
    SELECT *, unnest(['İLV', 'IRZ', '@EKİP.', '%']) AS search_term, unnest(['ilv', 'ırz', '@ekip.', '%']) AS needle
    FROM user_directory_replay WHERE deleted_at IS NULL
)
SELECT search_term, tenant_id, subject_id, (row_number() OVER hits - 1) // 10 + 1 AS page_no,
       ((row_number() OVER hits - 1) % 10 + 1)::INT AS row_no,
       count(*) OVER (PARTITION BY search_term, tenant_id) AS total, email, full_name, user_role, is_active
FROM tried
WHERE contains(lower(translate(full_name, 'İI', 'iı')), needle)
   OR contains(lower(translate(email, 'İI', 'iı')), needle)
WINDOW hits AS (PARTITION BY search_term, tenant_id ORDER BY email, subject_id)
