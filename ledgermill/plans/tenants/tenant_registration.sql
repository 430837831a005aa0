-- uses: distinct_requests
WITH named AS (
    SELECT request_id, seq, a, lower(replace(a.subdomain, 'İ', '?')) AS name
    FROM (SELECT *, tenant_args AS a FROM distinct_requests) WHERE command = 'register_tenant'
), checked AS (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(name, '[a-z0-9çğıöşü][a-z0-9çğıöşü-]{1,61}[a-z0-9çğıöşü]'), false)
            THEN 'bad_subdomain'
        WHEN name IN (SELECT subdomain FROM tenants) THEN 'subdomain_taken'
        WHEN a.tax_number != ''
            AND NOT regexp_full_match(regexp_replace(a.tax_number, '[ \t-\r-]', '', 'g'), '[0-9]{10,11}')
            THEN 'bad_tax_number'
        WHEN a.company_name IS NULL OR a.email IS NULL THEN 'missing_field' END AS refusal
    FROM named
), decided AS (
    SELECT *, coalesce(refusal, if(seq = min(seq) OVER (PARTITION BY name, refusal), 'created', 'duplicate')) AS outcome
    FROM checked
)
SELECT request_id, if(outcome = 'bad_subdomain', NULL, name) AS subdomain, outcome,
       if(outcome = 'created', 'trial', NULL) AS plan_name, if(outcome = 'created', 'active', NULL) AS tenant_status,
       if(outcome = 'created', TIMESTAMP '2024-02-14', NULL) AS trial_ends_at
FROM decided
