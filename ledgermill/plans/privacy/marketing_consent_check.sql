WITH pairs AS (
    SELECT message_id, m.tenant_id, m.subject_id, consent_id, given_at,
           (expires_at IS NULL OR expires_at >= m.created_at)
               AND (withdrawn_at > m.created_at OR (withdrawn_at IS NULL AND is_given)) AS in_force
    FROM messages m
    LEFT JOIN consents c
        ON c.tenant_id = m.tenant_id AND c.subject_id = m.subject_id AND c.purpose = 'marketing'
        AND given_at <= m.created_at
    WHERE m.purpose = 'marketing'
)
SELECT message_id, tenant_id, subject_id,
       CASE WHEN subject_id IS NULL THEN 'no_subject' WHEN bool_or(in_force) THEN 'covered'
            WHEN count(consent_id) > 0 THEN 'lapsed' ELSE 'no_consent' END AS verdict,
       first(consent_id ORDER BY given_at DESC, consent_id DESC) FILTER (in_force) AS consent_id
FROM pairs GROUP BY message_id, tenant_id, subject_id
