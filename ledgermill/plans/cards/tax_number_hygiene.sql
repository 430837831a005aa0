SELECT card_id, tenant_id,
       CASE WHEN coalesce(tax_number, '') = '' THEN 'missing'
            WHEN regexp_full_match(compact, '[0-9]{10,11}') THEN 'valid' ELSE 'invalid' END AS verdict,
       if(verdict = 'valid', compact, NULL) AS clean_tax_number,
       coalesce(regexp_full_match(tax_number, '[0-9]{10}'), false) AS fits_registration
FROM (SELECT *, regexp_replace(tax_number, '[ \t-\r-]', '', 'g') AS compact FROM party_cards)
