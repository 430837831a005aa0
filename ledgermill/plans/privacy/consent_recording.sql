-- uses: distinct_requests, lawful_terms
WITH checked AS (
    SELECT request_id, seq, tenant_id, subject_id, consent_args.purpose, coalesce(
               tenant_id IS NOT NULL AND subject_id IS NOT NULL AND consent_args.retention_period IS NOT NULL
               AND consent_args.purpose IN (SELECT term FROM lawful_terms WHERE column_name = 'purpose')
               AND consent_args.legal_basis IN (SELECT term FROM lawful_terms WHERE column_name = 'legal_basis')
               AND len(consent_args.data_categories) > 0 AND length(consent_args.consent_text) >= 10, false) AS is_valid
    FROM distinct_requests WHERE command = 'give_consent'
), active AS (
    SELECT tenant_id, subject_id, purpose, min(consent_id) AS consent_id FROM consents
    WHERE is_given AND withdrawn_at IS NULL AND (expires_at IS NULL OR expires_at >= TIMESTAMP '2024-01-31')
    GROUP BY ALL
)
SELECT request_id, tenant_id, subject_id, purpose,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN consent_id IS NOT NULL THEN 'already_active'
            WHEN row_number() OVER (PARTITION BY tenant_id, subject_id, purpose, is_valid ORDER BY seq) > 1
                THEN 'duplicate'
            ELSE 'recorded' END AS outcome,
       if(is_valid, consent_id, NULL) AS existing_consent_id
FROM checked LEFT JOIN active USING (tenant_id, subject_id, purpose)
