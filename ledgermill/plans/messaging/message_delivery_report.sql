-- uses: message_recipients, latest_gateway_reports
SELECT tenant_id, created_at::DATE AS sent_on, count(*) AS sent, count(*) FILTER (status = 'delivered') AS delivered,
       count(*) FILTER (status IN ('failed', 'expired')) AS failed, sent - delivered - failed AS unresolved,
       delivered / sent AS delivery_rate
FROM message_recipients LEFT JOIN latest_gateway_reports USING (tenant_id, provider_id)
WHERE is_sent AND channel = 'sms' AND created_at::DATE BETWEEN DATE '2023-12-15' AND DATE '2024-01-15'
GROUP BY 1, 2
