-- uses: message_recipients
SELECT m.tenant_id, m.channel, m.created_at::DATE AS sent_on, count(DISTINCT message_id) AS requests,
       count(recipient_no) AS recipients, count(*) FILTER (is_sent) AS sent,
       sum(if(is_sent AND m.channel = 'sms', parts, 0))::BIGINT AS segments, (segments * 0.05)::DECIMAL(38, 4) AS cost
FROM messages m LEFT JOIN message_recipients USING (message_id) GROUP BY 1, 2, 3
