-- uses: tenant_numbers
WITH totals AS (
    SELECT message_id, tenant_id, channel, len(recipients)::INT AS requested,
           (sum(len(recipients)) OVER (PARTITION BY tenant_id, channel ORDER BY created_at, message_id))::BIGINT
               AS running_total
    FROM messages
)
SELECT m.*, if(l.number = -1, NULL, greatest(coalesce(l.number, 0) - coalesce(u.number, 0), 0)) AS quota_left,
       quota_left IS NULL OR running_total <= quota_left AS admitted
FROM totals m
LEFT JOIN tenant_numbers l ON l.tenant_id = m.tenant_id AND l.resource = channel AND l.kind = 'limit'
LEFT JOIN tenant_numbers u ON u.tenant_id = m.tenant_id AND u.resource = channel AND u.kind = 'usage'
