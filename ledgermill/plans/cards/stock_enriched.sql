WITH codes AS (
    SELECT * FROM erp_codes
    QUALIFY row_number() OVER (PARTITION BY tenant_id, firm_no, code_table, erp_key ORDER BY code_id) = 1
)
SELECT s.card_id, s.tenant_id, s.card_code, s.title, s.sale_price, g.code AS group_code, g.title AS group_name,
       u.code AS unit_code, u.title AS unit_name
FROM stock_cards s
LEFT JOIN codes g
    ON g.code_table = 'sis_stokgrubu' AND g.tenant_id = s.tenant_id AND g.firm_no = s.firm_no AND g.erp_key = group_key
LEFT JOIN codes u
    ON u.code_table = 'sis_birim' AND u.tenant_id = s.tenant_id AND u.firm_no = s.firm_no AND u.erp_key = unit_key
