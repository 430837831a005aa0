-- uses: field_faults
SELECT call_id, record_no, field_name, tenant_id, service_name, reason FROM field_faults WHERE entity != 'code'
