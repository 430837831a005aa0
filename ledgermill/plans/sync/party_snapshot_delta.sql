-- uses: valid_parties
WITH incoming AS (
    SELECT * FROM valid_parties WHERE is_latest AND erp_key IS NOT NULL AND firm_no IS NOT NULL
), stored AS (
    SELECT * FROM party_cards SEMI JOIN incoming USING (tenant_id, firm_no) WHERE erp_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, firm_no, erp_key ORDER BY card_id) = 1
), compared AS (
    SELECT tenant_id, firm_no, erp_key, card_id, call_id,
           concat_ws(',', if(s.card_code IS DISTINCT FROM i.card_code, 'card_code', NULL),
                     if(s.title IS DISTINCT FROM i.title, 'title', NULL),
                     if(s.card_kind IS DISTINCT FROM i.card_kind, 'card_kind', NULL),
                     if(s.tax_number IS DISTINCT FROM i.tax_number, 'tax_number', NULL),
                     if(s.is_active IS DISTINCT FROM i.is_active, 'is_active', NULL)) AS differing
    FROM stored s FULL JOIN incoming i USING (tenant_id, firm_no, erp_key)
)
SELECT tenant_id, firm_no, erp_key, card_id,
       CASE WHEN card_id IS NULL THEN 'created' WHEN call_id IS NULL THEN 'gone'
            WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS delta,
       if(delta = 'changed', differing, NULL) AS changed_columns
FROM compared
