-- uses: export_decisions
WITH held(source_table, record_id, tenant_id, subject_id, main_text, created_at) AS (
    SELECT 'party_cards', card_id, tenant_id, subject_id, title, created_at FROM party_cards
    UNION ALL SELECT 'messages', message_id, tenant_id, subject_id, message_text, created_at FROM messages
    UNION ALL SELECT 'consents', consent_id, tenant_id, subject_id, consent_text, created_at FROM consents
    UNION ALL SELECT 'audit_log', audit_id, tenant_id, subject_id, event_type, created_at FROM audit_log
)
SELECT request_id, source_table, record_id, tenant_id, subject_id, export_format, main_text, created_at
FROM export_decisions JOIN held USING (tenant_id, subject_id)
WHERE outcome = 'exported' AND CASE source_table
    WHEN 'consents' THEN true
    WHEN 'audit_log' THEN include_audit IS DISTINCT FROM false
    ELSE (date_from IS NULL OR created_at >= date_from) AND (date_to IS NULL OR created_at <= date_to) END
