-- uses: valid_entries, declared_fields
WITH incoming AS (
    SELECT *, replace(service_name, '_listele', '') AS code_table FROM valid_entries
    WHERE is_latest AND service_name IN (SELECT service_name FROM declared_fields WHERE entity = 'code')
)
SELECT c.code_id, i.tenant_id, i.firm_no, i.code_table, i.erp_key, entry ->> 'kod' AS code, entry ->> 'ad' AS title,
       i.is_active, if(c.code_id IS NULL, 'insert', 'update') AS merge_action
FROM incoming i LEFT JOIN erp_codes c USING (tenant_id, code_table, firm_no, erp_key)
UNION ALL
SELECT code_id, tenant_id, firm_no, code_table, erp_key, code, title, is_active, 'keep'
FROM erp_codes ANTI JOIN incoming USING (tenant_id, code_table, firm_no, erp_key)
