WITH numbers AS (
    SELECT *, regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^(90|0)', '') AS national,
           if(regexp_full_match(national, '5[0-9]{9}'), '90' || national, NULL) AS mobile_number
    FROM party_cards
)
SELECT card_id, tenant_id,
       CASE WHEN coalesce(phone, '') = '' THEN 'missing' WHEN mobile_number IS NULL THEN 'invalid' ELSE 'mobile' END
           AS verdict,
       mobile_number, coalesce(regexp_full_match(phone, '\+90[0-9]{10}'), false) AS is_strict,
       CASE WHEN phone = '' THEN NULL WHEN starts_with(phone, '+90') THEN phone
            WHEN starts_with(phone, '0') THEN '+90' || phone[2:] ELSE '+90' || phone END AS display_phone
FROM numbers
