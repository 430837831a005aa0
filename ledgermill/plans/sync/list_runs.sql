-- One row per sync run and list service.
-- uses: landed_replies
SELECT tenant_id, run_id, service_name, service_name[:-9] AS table_name,
       count(DISTINCT page) AS pages, count(DISTINCT page) FILTER (NOT page_ok) AS failed_pages,
       sum(len(entries))::BIGINT AS records, min(called_at) AS started_at, max(called_at) AS finished_at,
       arg_max(coalesce(reply_message, 'no message'), call_id) FILTER (NOT page_ok) AS error_message
FROM (
    SELECT *, coalesce(page_offset, 0) AS page,
           bool_or(is_good) OVER (PARTITION BY tenant_id, run_id, service_name, coalesce(page_offset, 0)) AS page_ok
    FROM landed_replies WHERE run_id IS NOT NULL AND ends_with(service_name, '_listele')
)
GROUP BY ALL
