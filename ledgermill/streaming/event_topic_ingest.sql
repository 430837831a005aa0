-- uses: distinct_events, business_events
SELECT event_date, event_name, outcome, count(*) AS event_count,
       count(*) FILTER (received_at > occurred_at + INTERVAL 1 HOUR) AS late_count
FROM (
    SELECT *, occurred_at::DATE AS event_date,
           CASE WHEN tenant_id IS NULL OR tenant_id NOT IN (SELECT tenant_id FROM tenants) THEN 'unknown_tenant'
                WHEN event_name NOT IN ('usage.recorded', 'delivery.report', 'health.checked')
                    AND event_name NOT IN (FROM business_events) THEN 'unknown_event'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload' ELSE 'stored' END AS outcome
    FROM distinct_events
)
GROUP BY ALL
