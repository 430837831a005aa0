-- uses: tenant_numbers, usage_increments
SELECT tenant_id, resource, coalesce(max(number), 0) AS stored_value, count(amount) AS increments,
       coalesce(sum(amount), 0)::BIGINT AS added, stored_value + added AS new_value
FROM (
    SELECT tenant_id, resource, number, NULL AS amount FROM tenant_numbers WHERE kind = 'usage'
    UNION ALL SELECT tenant_id, resource, NULL, amount FROM usage_increments SEMI JOIN tenants USING (tenant_id)
)
GROUP BY tenant_id, resource
