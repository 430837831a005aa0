SELECT card_id, tenant_id, erp_key, card_code, title, card_kind, tax_number
FROM party_cards WHERE firm_no = 1 AND is_active ORDER BY tenant_id, card_code, card_id
