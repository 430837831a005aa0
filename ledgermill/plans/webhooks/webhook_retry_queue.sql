-- uses: webhook_entries
WITH failing AS (
    SELECT tenant_id, webhook_id, event_id, max(attempt_no) AS attempts,
           last(status_code ORDER BY called_at, call_id) AS last_status, max(called_at) AS last_called_at
    FROM connector_calls WHERE connector = 'webhook' AND event_id IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
), hooks AS (
    FROM webhook_entries QUALIFY hook_no = min(hook_no) OVER (PARTITION BY tenant_id, webhook_id)
)
SELECT tenant_id, webhook_id, event_id, url, attempts, coalesce(retry_count, 3) + 1 - attempts AS attempts_left,
       last_status, last_called_at, last_called_at + to_seconds(attempts) AS next_attempt_at
FROM failing JOIN hooks USING (tenant_id, webhook_id) WHERE is_active AND attempts <= coalesce(retry_count, 3)
