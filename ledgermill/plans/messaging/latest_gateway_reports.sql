-- The latest readable report on each provider id, and the number of them.
-- uses: distinct_events
SELECT tenant_id, body ->> '$.provider_id' AS provider_id,
       last(body ->> '$.status' ORDER BY occurred_at, event_id) AS status, max(occurred_at) AS status_at,
       count(*) AS reports
FROM distinct_events
WHERE event_name = 'delivery.report' AND json_type(body, '$.provider_id') = 'VARCHAR'
  AND json_type(body, '$.status') = 'VARCHAR'
GROUP BY 1, 2
