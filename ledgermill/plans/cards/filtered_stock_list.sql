SELECT card_id, tenant_id,
       (row_number() OVER (PARTITION BY tenant_id ORDER BY vat_rate DESC, card_code, card_id))::INT AS row_no,
       card_code, title, vat_rate, sale_price
FROM stock_cards
WHERE sale_price >= 50 AND sale_price < 5000 AND vat_rate > 0 AND vat_rate <= 20 AND is_active
  AND sync_status != 'error' AND card_kind IN ('MALZEME', 'HIZMET') AND firm_no NOT IN (0)
QUALIFY row_no BETWEEN 3 AND 102
