-- The numeric members of each tenant's limits and usage.
WITH documents AS (
    SELECT tenant_id, unnest(['limit', 'usage']) AS kind,
           try_cast(unnest([plan_limits, current_usage]) AS JSON) AS document
    FROM tenants
)
SELECT tenant_id, kind, resource, try_cast(document ->> ('/' || resource) AS DOUBLE) AS number
FROM (SELECT *, unnest(json_keys(document)) AS resource FROM documents)
WHERE json_type(document, '/' || resource) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
