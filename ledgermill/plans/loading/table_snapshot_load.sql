WITH loaded(source_table, tenant_id, id, created_at) AS (
    SELECT 'party_cards', tenant_id, card_id, created_at FROM party_cards
    UNION ALL SELECT 'tenants', tenant_id, NULL, created_at FROM tenants
    UNION ALL SELECT 'stock_cards', tenant_id, card_id, created_at FROM stock_cards
    UNION ALL SELECT 'invoices', tenant_id, invoice_id, created_at FROM invoices
    UNION ALL SELECT 'erp_codes', tenant_id, code_id, NULL FROM erp_codes
    UNION ALL SELECT 'consents', tenant_id, consent_id, created_at FROM consents
    UNION ALL SELECT 'audit_log', tenant_id, audit_id, created_at FROM audit_log
)
SELECT source_table, tenant_id, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       max(created_at) AS newest_at
FROM loaded GROUP BY ALL
