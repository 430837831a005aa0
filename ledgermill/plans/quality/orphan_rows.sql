WITH lines AS (SELECT DISTINCT * FROM voucher_lines),
owned(source_table, record_id, tenant_id) AS (
    SELECT 'party_cards', card_id, tenant_id FROM party_cards
    UNION ALL SELECT 'stock_cards', card_id, tenant_id FROM stock_cards
    UNION ALL SELECT 'invoices', invoice_id, tenant_id FROM invoices
)
SELECT source_table, record_id, 'tenant_id' AS column_name, tenant_id, tenant_id AS missing_value
FROM owned ANTI JOIN tenants USING (tenant_id)
UNION ALL
SELECT 'invoices', invoice_id, 'party_key', tenant_id, party_key::TEXT FROM invoices r
ANTI JOIN party_cards t ON t.tenant_id = r.tenant_id AND t.firm_no = r.firm_no AND t.erp_key = r.party_key
UNION ALL
SELECT 'voucher_lines', line_id, 'voucher_key', tenant_id, voucher_key::TEXT FROM lines r
ANTI JOIN invoices t ON t.tenant_id = r.tenant_id AND t.firm_no = r.firm_no AND t.erp_key = r.voucher_key
WHERE voucher_type = 'invoice' AND voucher_key IS NOT NULL
UNION ALL
SELECT 'voucher_lines', line_id, 'stock_key', tenant_id, stock_key::TEXT FROM lines r
ANTI JOIN stock_cards t ON t.tenant_id = r.tenant_id AND t.firm_no = r.firm_no AND t.erp_key = r.stock_key
WHERE voucher_type = 'invoice' AND stock_key IS NOT NULL
UNION ALL
SELECT 'voucher_lines', line_id, 'account_key', tenant_id, account_key::TEXT FROM lines r
ANTI JOIN erp_codes t
    ON t.code_table = 'muh_hesapkart' AND t.tenant_id = r.tenant_id AND t.firm_no = r.firm_no
    AND t.erp_key = r.account_key
WHERE voucher_type = 'journal' AND account_key IS NOT NULL
