-- uses: distinct_requests
SELECT consent_id, c.tenant_id, c.subject_id, purpose, is_given AND request_id IS NULL AS is_given,
       if(request_id IS NULL, withdrawn_at, TIMESTAMP '2024-01-31') AS withdrawn_at, request_id
FROM consents c
LEFT JOIN distinct_requests r
    ON command = 'withdraw_consent' AND r.tenant_id = c.tenant_id AND r.subject_id = c.subject_id
    AND r.consent_args.purpose = if(c.is_given AND c.withdrawn_at IS NULL, c.purpose, NULL)
QUALIFY row_number() OVER (PARTITION BY consent_id ORDER BY seq) = 1
