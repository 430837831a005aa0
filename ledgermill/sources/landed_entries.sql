-- One row per data entry of a good reply.
-- uses: landed_replies
SELECT call_id, tenant_id, service_name, run_id, page_offset, page_limit,
       generate_subscripts(entries, 1)::INT AS record_no, unnest(entries) AS entry
FROM landed_replies
