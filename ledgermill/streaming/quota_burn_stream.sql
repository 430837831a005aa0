-- uses: usage_increments, tenant_numbers
WITH running AS (
    SELECT i.*, date_trunc('month', occurred_at)::DATE AS month_start, coalesce(number, 0) AS quota_limit,
           quota_limit != -1 AND quota_limit <= sum(amount) OVER (
               PARTITION BY i.tenant_id, i.resource, month_start ORDER BY occurred_at, event_id) AS is_over
    FROM usage_increments i SEMI JOIN tenants USING (tenant_id)
    LEFT JOIN tenant_numbers l
        ON l.tenant_id = i.tenant_id AND kind = 'limit' AND l.resource = replace(i.resource, '_this_', '_per_')
    WHERE i.resource IN ('sms', 'whatsapp', 'api_calls_this_month')
)
SELECT tenant_id, resource, month_start, quota_limit, sum(amount)::BIGINT AS used,
       first(event_id ORDER BY occurred_at, event_id) FILTER (is_over) AS reached_event_id,
       min(occurred_at) FILTER (is_over) AS reached_at
FROM running GROUP BY ALL
