-- uses: requested_cards
SELECT request_id, entry_no, region_code, count(DISTINCT c.erp_key) AS candidates,
       CASE candidates WHEN 0 THEN 'unresolved' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome,
       if(candidates = 1, min(c.erp_key), NULL) AS region_key
FROM requested_cards r
LEFT JOIN erp_codes c
    ON c.code_table = 'sis_bolge' AND c.tenant_id = r.tenant_id AND c.firm_no = r.firm_no AND c.code = r.region_code
WHERE command = 'change_cards' AND region_code IS NOT NULL
GROUP BY request_id, entry_no, region_code
