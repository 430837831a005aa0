-- uses: landed_replies, landed_entries
WITH calls AS (
    SELECT * FROM landed_replies
    WHERE ends_with(service_name, '_listele') AND run_id IS NOT NULL AND page_offset >= 0 AND page_limit > 0
), listings AS (
    SELECT tenant_id, run_id, service_name,
           coalesce(list(DISTINCT page_offset) FILTER (is_good), []) AS good,
           generate_series(0, max(page_offset), max(page_limit)) AS expected, sum(len(entries))::BIGINT AS records
    FROM calls GROUP BY ALL
), repeats AS (
    SELECT tenant_id, run_id, service_name, count(entry ->> '_key') - count(DISTINCT entry ->> '_key') AS repeated
    FROM landed_entries SEMI JOIN calls USING (call_id) GROUP BY ALL
)
SELECT tenant_id, run_id, service_name, len(good) AS good_pages, len(missing) AS missing_pages,
       list_min(missing) AS first_missing_offset, len([o FOR o IN good IF o >= 5000]) AS pages_past_cap, records,
       coalesce(repeated, 0) AS repeated_records
FROM (SELECT *, [o FOR o IN expected IF NOT list_contains(good, o)] AS missing FROM listings)
LEFT JOIN repeats USING (tenant_id, run_id, service_name)
