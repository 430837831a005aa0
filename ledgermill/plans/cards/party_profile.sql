SELECT card_id, tenant_id, card_code, title, upper(replace(translate(title, 'iı', 'İI'), 'ß', 'SS')) AS title_upper,
       if(starts_with(tax_number, 'VD:'), tax_number[4:], tax_number) AS tax_no,
       CASE card_kind WHEN 'AL' THEN 'ALICI' WHEN 'SAT' THEN 'SATICI' ELSE 'ALICI_SATICI' END AS kind_label,
       email, phone
FROM party_cards WHERE is_active
