-- uses: webhook_entries, business_events, lawful_terms
WITH states(source_table, tenant_id, v) AS (
    SELECT 'party_cards', tenant_id, sync_status FROM party_cards
    UNION ALL SELECT 'stock_cards', tenant_id, sync_status FROM stock_cards
    UNION ALL SELECT 'invoices', tenant_id, sync_status FROM invoices
), terms(source_table, column_name, tenant_id, term) AS (
    SELECT 'consents', 'purpose', tenant_id, purpose FROM consents
    UNION ALL SELECT 'messages', 'purpose', tenant_id, purpose FROM messages
    UNION ALL SELECT 'consents', 'legal_basis', tenant_id, legal_basis FROM consents
    UNION ALL SELECT 'party_cards', 'legal_basis', tenant_id, legal_basis FROM party_cards
), strays(source_table, column_name, tenant_id, bad_value) AS (
    SELECT * FROM terms ANTI JOIN lawful_terms USING (column_name, term)
    UNION ALL SELECT source_table, 'sync_status', tenant_id, v FROM states WHERE v NOT IN ('pending', 'synced', 'error')
    UNION ALL SELECT 'party_cards', 'card_kind', tenant_id, card_kind FROM party_cards
        WHERE card_kind NOT IN ('AL', 'SAT', 'ALSAT')
    UNION ALL SELECT 'stock_cards', 'card_kind', tenant_id, card_kind FROM stock_cards
        WHERE card_kind NOT IN ('MALZEME', 'HIZMET', 'SABIT_KIYMET')
    UNION ALL SELECT 'invoices', 'invoice_kind', tenant_id, invoice_kind FROM invoices
        WHERE invoice_kind NOT IN ('ALIS', 'SATIS')
    UNION ALL SELECT 'tenants', 'plan_name', tenant_id, plan_name FROM tenants
        WHERE plan_name NOT IN ('trial', 'starter', 'professional', 'enterprise')
    UNION ALL SELECT 'messages', 'channel', tenant_id, channel FROM messages WHERE channel NOT IN ('sms', 'whatsapp')
    UNION ALL SELECT DISTINCT 'tenants', 'event_names', tenant_id, event_name
        FROM (SELECT tenant_id, unnest(event_names) AS event_name FROM webhook_entries)
        ANTI JOIN business_events USING (event_name)
)
SELECT source_table, column_name, bad_value, count(*) AS row_count, count(DISTINCT tenant_id) AS tenant_count
FROM strays WHERE bad_value IS NOT NULL GROUP BY ALL
