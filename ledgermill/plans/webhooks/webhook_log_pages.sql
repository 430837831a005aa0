SELECT call_id, tenant_id, webhook_id, (row_number() OVER (hook ORDER BY called_at DESC, call_id DESC))::INT AS row_no,
       count(*) OVER hook AS total, event_id, attempt_no, status_code, called_at
FROM (SELECT DISTINCT * FROM connector_calls) WHERE connector = 'webhook' AND webhook_id IS NOT NULL
WINDOW hook AS (PARTITION BY tenant_id, webhook_id)
QUALIFY row_no <= 50
