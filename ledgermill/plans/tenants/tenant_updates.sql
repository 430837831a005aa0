-- uses: distinct_requests
WITH patches AS (
    SELECT tenant_id, seq, a,
           coalesce(a.company_name, a.phone, a.tax_number) IS NOT NULL
           AND coalesce(length(a.company_name) BETWEEN 2 AND 100, true)
           AND coalesce(regexp_full_match(a.phone, '\+90[0-9]{10}'), true)
           AND (coalesce(a.tax_number, '') = ''
                OR regexp_full_match(regexp_replace(a.tax_number, '[ \t-\r-]', '', 'g'), '[0-9]{10,11}')) AS ok
    FROM (SELECT *, tenant_args AS a FROM distinct_requests) WHERE command = 'patch_tenant'
), folded AS (
    SELECT tenant_id, arg_max(a.company_name, seq) FILTER (ok) AS company_name,
           arg_max(a.phone, seq) FILTER (ok) AS phone, arg_max(a.tax_number, seq) FILTER (ok) AS tax_number,
           count(*) FILTER (ok) AS applied, count(*) FILTER (NOT ok) AS refused
    FROM patches GROUP BY 1
), suspended AS (
    SELECT DISTINCT tenant_id, true AS is_suspended FROM distinct_requests WHERE command = 'suspend_tenant'
)
SELECT tenant_id, coalesce(f.company_name, t.company_name) AS company_name, coalesce(f.phone, t.phone) AS phone,
       coalesce(f.tax_number, t.tax_number) AS tax_number,
       if(is_suspended, 'suspended', tenant_status) AS tenant_status, is_active AND is_suspended IS NULL AS is_active,
       coalesce(applied, 0) AS patches_applied, coalesce(refused, 0) AS patches_refused
FROM tenants t LEFT JOIN folded f USING (tenant_id) LEFT JOIN suspended USING (tenant_id)
