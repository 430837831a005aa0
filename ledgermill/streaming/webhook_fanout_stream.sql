-- uses: distinct_events, webhook_entries
SELECT event_id, hook_no, tenant_id, webhook_id, url, event_name, occurred_at, payload,
       coalesce(retry_count, 3) + 1 AS max_attempts
FROM distinct_events JOIN webhook_entries USING (tenant_id) WHERE is_active AND list_contains(event_names, event_name)
