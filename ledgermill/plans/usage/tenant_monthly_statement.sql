-- uses: erp_calls, distinct_requests, message_cost_report
WITH activity(tenant_id, happened, requests, sent, cost, credit) AS (
    SELECT tenant_id, received_at::DATE, 1, 0, 0, 0 FROM distinct_requests
    UNION ALL SELECT tenant_id, sent_on, 0, if(channel = 'sms', sent, 0), cost, 0 FROM message_cost_report
    UNION ALL SELECT tenant_id, called_at::DATE, 0, 0, 0, charge FROM erp_calls
)
SELECT *, plan_fee + sms_cost AS total_due FROM (
    SELECT tenant_id, date_trunc('month', happened)::DATE AS month_start,
           coalesce(MAP {'starter': 99, 'professional': 299, 'enterprise': 999}[plan_name], 0) AS plan_fee,
           sum(requests)::BIGINT AS request_count, sum(sent)::BIGINT AS sms_sent, sum(cost) AS sms_cost,
           sum(credit) AS erp_credit
    FROM activity JOIN tenants USING (tenant_id) GROUP BY ALL
)
