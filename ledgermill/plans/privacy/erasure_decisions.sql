-- Each erasure request with its outcome.
-- uses: distinct_requests
SELECT request_id, seq, tenant_id, subject_id, privacy_args.table_names,
       CASE WHEN tenant_id IS NULL OR subject_id IS NULL THEN 'invalid'
            WHEN privacy_args.confirmed IS DISTINCT FROM true THEN 'unconfirmed'
            WHEN EXISTS (
                FROM party_cards c WHERE c.tenant_id = r.tenant_id AND c.subject_id = r.subject_id
                    AND legal_basis = 'legal_obligation' AND retention_until > TIMESTAMP '2024-01-31'
            ) THEN 'legal_hold'
            ELSE 'granted' END AS outcome
FROM distinct_requests r WHERE command = 'erase_data'
