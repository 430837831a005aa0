-- One row per recipient of each message.
SELECT * EXCLUDE (entry), entry.phone, entry.reply, coalesce(starts_with(entry.reply, '00'), false) AS is_sent,
       string_split(entry.reply, ' ')[2] AS provider_id,
       if(length(message_text) <= 160, 1, (length(message_text) + 152) // 153)::INT AS parts
FROM (
    SELECT * EXCLUDE (recipients), len(recipients) AS recipient_count,
           generate_subscripts(recipients, 1)::INT AS recipient_no, unnest(recipients) AS entry
    FROM messages
)
