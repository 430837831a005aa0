WITH states AS (
    SELECT tenant_id, 'party_cards' AS source_table, sync_status, last_sync_at, 1 AS one FROM party_cards
    UNION ALL SELECT tenant_id, 'stock_cards', sync_status, last_sync_at, 1 FROM stock_cards
    UNION ALL SELECT tenant_id, 'invoices', sync_status, last_sync_at, 1 FROM invoices
)
SELECT tenant_id, source_table, count(one) AS total, count(*) FILTER (sync_status = 'synced') AS synced,
       count(*) FILTER (sync_status = 'pending') AS pending, count(*) FILTER (sync_status = 'error') AS errors,
       max(last_sync_at) AS last_sync_at
FROM (SELECT tenant_id, unnest(['party_cards', 'stock_cards', 'invoices']) AS source_table FROM tenants)
LEFT JOIN states USING (tenant_id, source_table)
GROUP BY ALL
