-- uses: valid_entries
WITH incoming AS (SELECT * FROM valid_entries WHERE is_latest AND service_name = 'scf_faturafisi_listele')
SELECT s.invoice_id, i.tenant_id, i.firm_no, i.erp_key,
       if(s.invoice_id IS NULL, i.period_no, s.period_no) AS period_no,
       entry ->> 'faturafisnumarasi' AS invoice_no, (entry ->> 'faturafistarihi')::DATE AS invoice_date,
       (entry ->> '_key_scf_carikart')::BIGINT AS party_key, (entry ->> 'toplamtutar')::DECIMAL(18, 4) AS total_amount,
       (entry ->> 'kdvtoplami')::DECIMAL(18, 4) AS vat_amount, entry ->> 'faturatipi' AS invoice_kind,
       i.changed_at, 'synced' AS sync_status, TIMESTAMP '2024-01-31' AS last_sync_at,
       if(s.invoice_id IS NULL, NULL, TIMESTAMP '2024-01-31') AS updated_at,
       if(s.invoice_id IS NULL, 'insert', 'update') AS merge_action
FROM incoming i LEFT JOIN invoices s USING (tenant_id, firm_no, erp_key)
UNION ALL
SELECT invoice_id, tenant_id, firm_no, erp_key, period_no, invoice_no, invoice_date, party_key, total_amount,
       vat_amount, invoice_kind, changed_at, sync_status, last_sync_at, updated_at, 'keep'
FROM invoices ANTI JOIN incoming USING (tenant_id, firm_no, erp_key)
