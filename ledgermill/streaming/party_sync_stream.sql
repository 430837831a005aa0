-- uses: valid_parties
WITH incoming AS (SELECT * FROM valid_parties WHERE is_latest)
SELECT c.card_id, i.tenant_id, i.firm_no, i.erp_key, i.card_code, i.title, i.card_kind, i.tax_number, i.is_active,
       i.changed_at, i.call_id
FROM incoming i LEFT JOIN party_cards c USING (tenant_id, firm_no, erp_key)
UNION ALL
SELECT card_id, tenant_id, firm_no, erp_key, card_code, title, card_kind, tax_number, is_active, changed_at, NULL
FROM party_cards ANTI JOIN incoming USING (tenant_id, firm_no, erp_key)
