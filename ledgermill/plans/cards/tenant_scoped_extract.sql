WITH context AS (SELECT tenant_id FROM party_cards GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1),
scoped AS (
    SELECT 'admin' AS access_scope, * FROM party_cards
    UNION ALL SELECT 'tenant', * FROM party_cards SEMI JOIN context USING (tenant_id)
    UNION ALL SELECT 'firm_period', * FROM party_cards SEMI JOIN context USING (tenant_id)
        WHERE firm_no = 1 AND period_no = 1
)
SELECT access_scope, card_id, tenant_id, erp_key, card_code, title, card_kind, tax_number
FROM scoped WHERE is_active AND deleted_at IS NULL
