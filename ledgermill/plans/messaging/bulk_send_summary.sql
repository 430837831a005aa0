-- uses: message_recipients
SELECT message_id, tenant_id, count(*)::INT AS total_count, (count(*) FILTER (is_sent))::INT AS successful_count,
       (count(*) FILTER (NOT is_sent))::INT AS failed_count,
       (count(*) FILTER (coalesce(reply, '') = ''))::INT AS unanswered_count,
       first(reply ORDER BY times DESC, reply) FILTER (NOT is_sent AND reply != '') AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY message_id, reply) AS times FROM message_recipients)
WHERE recipient_count >= 2 GROUP BY ALL
