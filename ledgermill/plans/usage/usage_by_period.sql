-- uses: usage_increments
WITH january AS (
    SELECT *, occurred_at::DATE = DATE '2024-01-30' AS today FROM usage_increments
    WHERE occurred_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
)
SELECT tenant_id, sum(if(resource = 'sms' AND today, amount, 0))::BIGINT AS sms_today,
       sum(if(resource = 'sms', amount, 0))::BIGINT AS sms_month,
       sum(if(resource = 'whatsapp' AND today, amount, 0))::BIGINT AS whatsapp_today,
       sum(if(resource = 'whatsapp', amount, 0))::BIGINT AS whatsapp_month,
       sum(if(resource = 'api_calls_this_month' AND today, amount, 0))::BIGINT AS api_requests_today
FROM tenants LEFT JOIN january USING (tenant_id) GROUP BY 1
