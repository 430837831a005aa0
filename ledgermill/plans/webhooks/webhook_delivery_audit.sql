-- uses: webhook_entries, webhook_fanout_stream
WITH deliveries AS (
    SELECT tenant_id, hook_no, event_id, count(call_id) > 0 AS was_tried,
           min(epoch_us(called_at) - epoch_us(occurred_at)) FILTER (status_code BETWEEN 200 AND 299) / 1e6 AS delay
    FROM webhook_fanout_stream
    LEFT JOIN (FROM connector_calls WHERE connector = 'webhook') USING (tenant_id, webhook_id, event_id)
    GROUP BY ALL
)
SELECT tenant_id, hook_no, webhook_id, count(event_id) AS due, count(delay) AS delivered,
       count(*) FILTER (was_tried AND delay IS NULL) AS failing, count(*) FILTER (NOT was_tried) AS never_tried,
       avg(delay) AS mean_delay_seconds
FROM webhook_entries LEFT JOIN deliveries USING (tenant_id, hook_no) WHERE is_active GROUP BY ALL
