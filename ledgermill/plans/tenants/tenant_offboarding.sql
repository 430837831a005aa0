WITH owned AS (
    SELECT 'tenants' AS source_table, tenant_id FROM tenants
    UNION ALL SELECT 'party_cards', tenant_id FROM party_cards
    UNION ALL SELECT 'stock_cards', tenant_id FROM stock_cards
    UNION ALL SELECT 'invoices', tenant_id FROM invoices
), removed AS (
    SELECT tenant_id FROM tenants SEMI JOIN (FROM api_requests WHERE command = 'delete_tenant') USING (tenant_id)
)
SELECT source_table, tenant_id, count(*) AS rows_before, count(*) FILTER (tenant_id NOT IN (FROM removed)) AS rows_after
FROM owned GROUP BY source_table, tenant_id
