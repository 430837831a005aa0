-- uses: landed_entries, declared_fields
WITH declared AS (
    SELECT * FROM declared_fields WHERE entity != 'code'
), records AS (
    SELECT * FROM landed_entries SEMI JOIN declared USING (service_name)
), names AS (
    SELECT service_name, field_name FROM declared UNION SELECT service_name, unnest(json_keys(entry)) FROM records
), counted AS (
    SELECT service_name, field_name, count(v) AS filled, count(call_id) - count(v) AS unfilled,
           count(DISTINCT tenant_id) FILTER (v IS NOT NULL) AS tenants_using
    FROM (SELECT *, entry ->> ('/' || field_name) AS v FROM names LEFT JOIN records USING (service_name))
    GROUP BY ALL
)
SELECT service_name, field_name, d.kind IS NOT NULL AS is_declared, coalesce(d.is_required, false) AS is_required,
       filled, unfilled, tenants_using,
       CASE WHEN d.kind IS NULL THEN 'undeclared' WHEN filled = 0 THEN 'never_filled'
            WHEN d.is_required AND unfilled > 0 THEN 'required_missing' ELSE 'ok' END AS finding
FROM counted LEFT JOIN declared d USING (service_name, field_name)
