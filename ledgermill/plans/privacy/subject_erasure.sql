-- uses: erased_records
WITH held(source_table, record_id, tenant_id, plain, mask) AS (
    SELECT 'party_cards', card_id, tenant_id, [title, email, phone, tax_number], ['anonymized'] FROM party_cards
    UNION ALL
    SELECT 'messages', message_id, tenant_id, [message_text, NULL, recipients[1].phone], ['anonymized'] FROM messages
    UNION ALL
    SELECT 'consents', consent_id, tenant_id, [user_agent, subject_email, ip_address],
           ['anonymized', 'anonymized@example.com', '0.0.0.0']
    FROM consents
)
SELECT source_table, record_id, tenant_id, masked, shown[1] AS main_text, shown[2] AS email, shown[3] AS contact,
       shown[4] AS tax_number
FROM (
    SELECT *, request_id IS NOT NULL AS masked, if(masked, mask, plain) AS shown
    FROM held LEFT JOIN erased_records USING (source_table, record_id)
)
