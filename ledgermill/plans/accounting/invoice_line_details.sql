-- uses: lines_with_headers
SELECT line_id, l.tenant_id, invoice_id, invoice_no, invoice_date, invoice_kind, p.title AS party_title,
       s.card_code AS stock_code, s.title AS stock_title, quantity, round(net, 4)::DECIMAL(38, 4) AS net_amount
FROM lines_with_headers l
LEFT JOIN party_cards p ON p.tenant_id = l.tenant_id AND p.firm_no = l.firm_no AND p.erp_key = l.party_key
LEFT JOIN stock_cards s ON s.tenant_id = l.tenant_id AND s.firm_no = l.firm_no AND s.erp_key = l.stock_key
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY p.card_id, s.card_id) = 1
