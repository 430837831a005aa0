-- uses: valid_entries
WITH incoming AS (SELECT * FROM valid_entries WHERE is_latest AND service_name = 'scf_stokkart_listele')
SELECT c.card_id, i.tenant_id, i.firm_no, i.erp_key, if(c.card_id IS NULL, i.period_no, c.period_no) AS period_no,
       entry ->> 'stokkartkodu' AS card_code, entry ->> 'stokkartadi' AS title, entry ->> 'stokkarttipi' AS card_kind,
       (entry ->> '_key_sis_stokgrubu')::BIGINT AS group_key, (entry ->> '_key_sis_birim')::BIGINT AS unit_key,
       coalesce(entry ->> 'kdvorani', '0')::DECIMAL(18, 4) AS vat_rate,
       coalesce(entry ->> 'satisfiyati', '0')::DECIMAL(18, 4) AS sale_price,
       i.is_active, i.changed_at, 'synced' AS sync_status, TIMESTAMP '2024-01-31' AS last_sync_at,
       if(c.card_id IS NULL, NULL, TIMESTAMP '2024-01-31') AS updated_at,
       if(c.card_id IS NULL, 'insert', 'update') AS merge_action
FROM incoming i LEFT JOIN stock_cards c USING (tenant_id, firm_no, erp_key)
UNION ALL
SELECT card_id, tenant_id, firm_no, erp_key, period_no, card_code, title, card_kind, group_key, unit_key, vat_rate,
       sale_price, is_active, changed_at, sync_status, last_sync_at, updated_at, 'keep'
FROM stock_cards ANTI JOIN incoming USING (tenant_id, firm_no, erp_key)
