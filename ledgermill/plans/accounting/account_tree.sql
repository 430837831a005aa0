-- uses: chart_of_accounts
WITH RECURSIVE walk AS (
    SELECT a.tenant_id, a.firm_no, a.erp_key, a.parent_key IS NULL AS is_rooted, a.erp_key AS top, 0 AS steps,
           a.erp_key::TEXT AS trail
    FROM chart_of_accounts a
    ANTI JOIN chart_of_accounts p ON p.tenant_id = a.tenant_id AND p.firm_no = a.firm_no AND p.erp_key = a.parent_key
    UNION ALL
    SELECT a.tenant_id, a.firm_no, a.erp_key, is_rooted, top, steps + 1, trail || '/' || a.erp_key
    FROM walk w
    JOIN chart_of_accounts a ON a.tenant_id = w.tenant_id AND a.firm_no = w.firm_no AND a.parent_key = w.erp_key
)
SELECT code_id, tenant_id, firm_no, erp_key,
       CASE is_rooted WHEN true THEN 'rooted' WHEN false THEN 'orphaned' ELSE 'cyclic' END AS tree_status,
       if(is_rooted, top, NULL) AS root_key, if(is_rooted, steps, NULL) AS depth, if(is_rooted, trail, NULL) AS key_path
FROM chart_of_accounts LEFT JOIN walk USING (tenant_id, firm_no, erp_key)
