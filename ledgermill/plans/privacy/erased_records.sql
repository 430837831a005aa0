-- Each row that a granted erasure covers, with the first request to cover it.
-- uses: erasure_decisions
WITH held(source_table, record_id, tenant_id, subject_id) AS (
    SELECT 'party_cards', card_id, tenant_id, subject_id FROM party_cards WHERE NOT is_anonymized
    UNION ALL SELECT 'messages', message_id, tenant_id, subject_id FROM messages WHERE NOT is_anonymized
    UNION ALL SELECT 'consents', consent_id, tenant_id, subject_id FROM consents
)
SELECT source_table, record_id, arg_min(request_id, seq) AS request_id
FROM erasure_decisions JOIN held USING (tenant_id, subject_id)
WHERE outcome = 'granted'
  AND (source_table = 'consents' OR coalesce(len(table_names), 0) = 0 OR list_contains(table_names, source_table))
GROUP BY ALL
