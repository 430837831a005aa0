-- uses: tenant_numbers
SELECT l.tenant_id, l.resource, plan_name, l.number AS quota_limit, coalesce(u.number, 0) AS used,
       if(quota_limit = -1, NULL, greatest(quota_limit - used, 0)) AS remaining,
       if(quota_limit = -1, NULL, 100 * used / greatest(quota_limit, 1)) AS percent_used,
       quota_limit != -1 AND used >= quota_limit AS exceeded
FROM tenant_numbers l JOIN tenants USING (tenant_id)
LEFT JOIN tenant_numbers u ON u.tenant_id = l.tenant_id AND u.kind = 'usage' AND u.resource = CASE
    WHEN l.resource = 'api_calls_per_month' THEN 'api_calls_this_month'
    WHEN l.resource IN ('workflows', 'integrations', 'users') THEN 'active_' || l.resource
    WHEN l.resource = 'storage_gb' THEN 'storage_used_gb' ELSE l.resource END
WHERE l.kind = 'limit'
