-- uses: valid_parties
WITH incoming AS (SELECT * FROM valid_parties WHERE is_latest)
SELECT c.card_id, i.tenant_id, i.firm_no, i.erp_key, if(c.card_id IS NULL, i.period_no, c.period_no) AS period_no,
       i.card_code, i.title, i.card_kind, i.tax_number, i.tax_office, i.region_key, i.rep_key, i.is_active,
       i.changed_at, 'synced' AS sync_status, TIMESTAMP '2024-01-31' AS last_sync_at,
       if(c.card_id IS NULL, NULL, TIMESTAMP '2024-01-31') AS updated_at,
       if(c.card_id IS NULL, 'insert', 'update') AS merge_action
FROM incoming i LEFT JOIN party_cards c USING (tenant_id, firm_no, erp_key)
UNION ALL
SELECT card_id, tenant_id, firm_no, erp_key, period_no, card_code, title, card_kind, tax_number, tax_office,
       region_key, rep_key, is_active, changed_at, sync_status, last_sync_at, updated_at, 'keep'
FROM party_cards ANTI JOIN incoming USING (tenant_id, firm_no, erp_key)
