-- One row per entry of each tenant's webhook list.
SELECT tenant_id, hook_no, hook.*
FROM (SELECT tenant_id, generate_subscripts(webhooks, 1)::INT AS hook_no, unnest(webhooks) AS hook FROM tenants)
