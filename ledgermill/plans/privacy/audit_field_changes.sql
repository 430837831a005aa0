WITH parsed AS (
    SELECT *, try_cast(coalesce(old_values, '{}') AS JSON) AS a, try_cast(coalesce(new_values, '{}') AS JSON) AS b
    FROM audit_log WHERE event_type IN ('UPDATE', 'CONSENT_WITHDRAWN')
), named AS (
    SELECT *, unnest(list_distinct(json_keys(a) || json_keys(b))) AS field_name
    FROM parsed WHERE json_type(a) = 'OBJECT' AND json_type(b) = 'OBJECT'
), compared AS (
    SELECT *, '/' || field_name AS pointer,
           if(json_type(a, pointer) IN ('OBJECT', 'ARRAY'), NULL, a ->> pointer) AS old_value,
           if(json_type(b, pointer) IN ('OBJECT', 'ARRAY'), NULL, b ->> pointer) AS new_value
    FROM named
)
SELECT audit_id, field_name, tenant_id, table_name, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
FROM compared WHERE old_value IS DISTINCT FROM new_value
