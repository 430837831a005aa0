-- uses: webhook_entries, business_events
WITH sent AS (
    SELECT request_id, tenant_id, command, webhook_args.*, row_number() OVER (ORDER BY received_at, request_id) AS seq
    FROM (SELECT DISTINCT * FROM admin_requests) SEMI JOIN tenants USING (tenant_id)
    WHERE webhook_args.webhook_id IS NOT NULL
), deleted AS (
    SELECT tenant_id, webhook_id, max(seq) AS last_delete FROM sent WHERE command = 'delete_webhook' GROUP BY ALL
), kept AS (
    FROM webhook_entries ANTI JOIN deleted USING (tenant_id, webhook_id)
), created AS (
    SELECT tenant_id, webhook_id, url, event_names, coalesce(is_active, true) AS is_active,
           coalesce(retry_count, 3) AS retry_count, request_id, seq
    FROM sent LEFT JOIN deleted USING (tenant_id, webhook_id) ANTI JOIN kept USING (tenant_id, webhook_id)
    WHERE command = 'create_webhook' AND seq > coalesce(last_delete, 0)
      AND regexp_matches(url, '^[hH][tT][tT][pP][sS]?://[a-zA-Z0-9]')
      AND coalesce(sent.retry_count, 0) BETWEEN 0 AND 10 AND len(event_names) > 0
      AND NOT EXISTS (FROM (SELECT unnest(event_names) AS event_name) ANTI JOIN business_events USING (event_name))
    QUALIFY seq = min(seq) OVER (PARTITION BY tenant_id, webhook_id)
)
SELECT tenant_id, (row_number() OVER (PARTITION BY tenant_id ORDER BY seq NULLS FIRST, listed.hook_no))::INT AS hook_no,
       webhook_id, url,
       CASE WHEN event_names IS NOT NULL THEN coalesce(array_to_string(event_names, ','), '') END AS event_names,
       is_active, retry_count, request_id
FROM (FROM kept UNION ALL BY NAME FROM created) AS listed
