-- The valid party records as card columns.
-- uses: valid_entries
SELECT tenant_id, firm_no, erp_key, period_no, is_active, changed_at, call_id, is_latest,
       entry ->> 'carikartkodu' AS card_code, entry ->> 'unvan' AS title, entry ->> 'carikarttipi' AS card_kind,
       entry ->> 'verginumarasi' AS tax_number, entry ->> 'vergidairesi' AS tax_office,
       try_cast(entry ->> '_key_sis_bolge' AS BIGINT) AS region_key,
       try_cast(entry ->> '_key_sis_temsilci' AS BIGINT) AS rep_key
FROM valid_entries WHERE service_name = 'scf_carikart_listele'
