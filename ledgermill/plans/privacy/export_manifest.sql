-- uses: export_decisions, subject_export
SELECT request_id, outcome, count(*) FILTER (source_table = 'party_cards') AS party_rows,
       count(*) FILTER (source_table = 'messages') AS message_rows,
       count(*) FILTER (source_table = 'consents') AS consent_rows,
       count(*) FILTER (source_table = 'audit_log') AS audit_rows, count(source_table) AS record_count,
       coalesce(string_agg(DISTINCT source_table, ',' ORDER BY source_table), '') AS tables_exported
FROM export_decisions LEFT JOIN subject_export USING (request_id) GROUP BY ALL
