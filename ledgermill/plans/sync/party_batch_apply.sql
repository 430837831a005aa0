-- uses: requested_cards
WITH changes AS (
    SELECT * FROM requested_cards WHERE command = 'change_cards' AND tenant_id IS NOT NULL AND firm_no IS NOT NULL
), last_changes AS (
    SELECT * FROM changes WHERE operation = 'delete' OR (operation = 'update' AND is_whole)
    QUALIFY row_number() OVER (PARTITION BY tenant_id, firm_no, erp_key ORDER BY seq DESC, entry_no DESC) = 1
)
SELECT card_id, tenant_id, firm_no, period_no, erp_key, card_code, title, card_kind, tax_number, 'keep' AS merge_action
FROM party_cards ANTI JOIN last_changes USING (tenant_id, firm_no, erp_key)
UNION ALL
SELECT card_id, tenant_id, firm_no, c.period_no, erp_key, u.card_code, u.title, u.card_kind, u.tax_number, 'update'
FROM party_cards c JOIN last_changes u USING (tenant_id, firm_no, erp_key) WHERE operation = 'update'
UNION ALL
SELECT NULL, tenant_id, firm_no, period_no, NULL, card_code, title, card_kind, tax_number, 'insert'
FROM changes WHERE operation = 'create' AND is_whole
