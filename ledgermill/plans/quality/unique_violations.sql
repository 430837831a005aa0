WITH synced(source_table, id, tenant_id, firm_no, names, texts) AS (
    SELECT 'party_cards', card_id, tenant_id, firm_no, ['erp_key', 'card_code'], [erp_key::TEXT, card_code]
    FROM party_cards
    UNION ALL
    SELECT 'stock_cards', card_id, tenant_id, firm_no, ['erp_key', 'card_code'], [erp_key::TEXT, card_code]
    FROM stock_cards
    UNION ALL
    SELECT 'invoices', invoice_id, tenant_id, firm_no, ['erp_key', 'invoice_no'], [erp_key::TEXT, invoice_no]
    FROM invoices
)
SELECT source_table, column_name, tenant_id, firm_no, repeated_value, count(*) AS row_count, min(id) AS first_id,
       max(id) AS last_id
FROM (SELECT *, unnest(names) AS column_name, unnest(texts) AS repeated_value FROM synced)
WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
