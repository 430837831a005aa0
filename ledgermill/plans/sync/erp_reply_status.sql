-- uses: landed_replies, declared_fields
SELECT call_id, tenant_id, service_name, reply_code, reply_message, is_good, len(entries)::INT AS record_count
FROM landed_replies SEMI JOIN declared_fields USING (service_name)
