-- uses: message_recipients
WITH prepared AS (
    SELECT *, regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^(90|0)', '') AS national,
           if(regexp_full_match(national, '5[0-9]{9}'), '90' || national, NULL) AS mobile
    FROM message_recipients
)
SELECT message_id, recipient_no, tenant_id, channel, mobile AS phone,
       coalesce(nullif(sender_name, ''), 'FIRMA') AS sender,
       CASE WHEN recipient_count > 1000 THEN 'too_many'
            WHEN regexp_full_match(message_text, '[ \t-\r]*') OR length(message_text) > if(channel = 'sms', 1520, 4096)
                THEN 'bad_text'
            WHEN channel = 'sms' AND NOT regexp_full_match(sender, '[A-Z0-9]{1,11}') THEN 'bad_sender'
            WHEN mobile IS NULL THEN 'bad_phone' ELSE 'ready' END AS outcome,
       if(outcome = 'ready' AND channel = 'sms', parts, NULL) AS segments, (segments * 0.05)::DECIMAL(18, 4) AS cost
FROM prepared
