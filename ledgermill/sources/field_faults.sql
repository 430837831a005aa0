-- One row per landed record and faulty field.
-- uses: landed_entries, declared_fields
SELECT * FROM (
    SELECT call_id, record_no, field_name, tenant_id, service_name, entity,
           CASE WHEN v IS NULL THEN CASE WHEN is_required THEN 'missing' END
                WHEN length(v) > size THEN 'too_long'
                WHEN NOT list_contains(allowed, v) THEN 'bad_value'
                WHEN NOT CASE kind
                    WHEN 'bigint' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
                    WHEN 'int' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS INT) IS NOT NULL
                    WHEN 'amount' THEN regexp_full_match(v, '-?\d+(\.\d+)?')
                        AND try_cast(v AS DECIMAL(18, 4)) IS NOT NULL
                    WHEN 'flag' THEN v IN ('true', 'false', '1', '0')
                    WHEN 'date' THEN v IS NOT DISTINCT FROM strftime(try_cast(v AS DATE), '%Y-%m-%d')
                    WHEN 'time' THEN v IS NOT DISTINCT FROM strftime(try_cast(v AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                END THEN 'bad_type'
           END AS reason
    FROM (SELECT *, entry ->> ('$.' || field_name) AS v FROM landed_entries JOIN declared_fields USING (service_name))
) WHERE reason IS NOT NULL
