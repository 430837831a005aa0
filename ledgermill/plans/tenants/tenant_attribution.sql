-- uses: distinct_requests
WITH found AS (
    SELECT *, split_part(host_name, '.', 1) AS label,
           CASE WHEN regexp_matches(url_path, '^/(health|metrics|docs|openapi\.json|redoc|favicon\.ico)')
                  OR regexp_matches(url_path, '^/api/v1/(auth/register-tenant|system)') THEN 'exempt'
                WHEN header_tenant != '' THEN 'header'
                WHEN contains(host_name, '.') AND label NOT IN ('', 'www', 'api', 'admin') THEN 'subdomain'
                WHEN tenant_id IS NOT NULL THEN 'token' ELSE 'none' END AS found_by
    FROM distinct_requests
), named AS (
    SELECT request_id, found_by, CASE found_by
        WHEN 'header' THEN if(regexp_full_match(header_tenant, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
                              lower(header_tenant), NULL)
        WHEN 'subdomain' THEN (SELECT min(tenant_id) FROM tenants WHERE subdomain = lower(label) AND 'İ' NOT IN label)
        WHEN 'token' THEN tenant_id END AS claimed
    FROM found
)
SELECT request_id, found_by, tenant_id AS resolved_tenant,
       CASE WHEN found_by = 'exempt' THEN 'exempt' WHEN tenant_id IS NULL THEN 'tenant_required'
            WHEN is_active THEN 'ok' ELSE 'tenant_inactive' END AS verdict
FROM named LEFT JOIN tenants ON tenant_id = claimed
