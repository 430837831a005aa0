-- uses: list_runs
SELECT tenant_id, table_name, count(*) OVER (PARTITION BY tenant_id, table_name) AS runs, run_id,
       finished_at AS last_sync_at, records AS record_count,
       if(failed_pages > 0, 'error', 'success') AS sync_status, error_message
FROM list_runs
QUALIFY row_number() OVER (PARTITION BY tenant_id, table_name ORDER BY finished_at DESC, run_id DESC) = 1
