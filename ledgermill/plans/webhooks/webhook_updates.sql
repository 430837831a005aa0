-- uses: distinct_requests, webhook_entries, business_events
WITH accepted AS (
    SELECT tenant_id, seq, a FROM (SELECT *, webhook_args AS a FROM distinct_requests)
    WHERE command = 'patch_webhook'
      AND (a.url IS NOT NULL OR a.event_names IS NOT NULL OR a.is_active IS NOT NULL OR a.retry_count IS NOT NULL)
      AND coalesce(a.retry_count, 0) BETWEEN 0 AND 10 AND coalesce(len(a.event_names), 1) > 0
      AND NOT EXISTS (FROM (SELECT unnest(webhook_args.event_names) AS event_name)
                      ANTI JOIN business_events USING (event_name))
), folded AS (
    SELECT tenant_id, a.webhook_id, arg_max(a.url, seq) AS url, arg_max(a.event_names, seq) AS event_names,
           arg_max(a.is_active, seq) AS is_active, arg_max(a.retry_count, seq) AS retry_count, count(*) AS patches
    FROM accepted GROUP BY 1, 2
)
SELECT tenant_id, hook_no, webhook_id, coalesce(p.url, h.url) AS url,
       CASE WHEN coalesce(p.event_names, h.event_names) IS NOT NULL
            THEN coalesce(array_to_string(coalesce(p.event_names, h.event_names), ','), '') END AS event_names,
       coalesce(p.is_active, h.is_active) AS is_active, coalesce(p.retry_count, h.retry_count) AS retry_count,
       coalesce(patches, 0) AS patches_applied
FROM webhook_entries h LEFT JOIN folded p USING (tenant_id, webhook_id)
