-- uses: message_recipients, latest_gateway_reports
SELECT message_id, recipient_no, tenant_id, provider_id, coalesce(status, 'sent') AS delivery_status, status_at,
       coalesce(reports, 0) AS reports
FROM message_recipients LEFT JOIN latest_gateway_reports USING (tenant_id, provider_id) WHERE is_sent
