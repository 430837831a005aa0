WITH held(source_table, record_id, tenant_id, retention_until, was_anonymized, body, number) AS (
    SELECT 'party_cards', card_id, tenant_id, retention_until, is_anonymized, title, phone FROM party_cards
    UNION ALL
    SELECT 'messages', message_id, tenant_id, retention_until, is_anonymized, message_text, recipients[1].phone
    FROM messages
)
SELECT source_table, record_id, tenant_id,
       coalesce(retention_until <= TIMESTAMP '2024-01-31' AND NOT was_anonymized, false) AS swept,
       swept OR was_anonymized AS is_anonymized, if(swept, 'anonymized', body) AS main_text,
       if(swept, NULL, number) AS phone
FROM held
