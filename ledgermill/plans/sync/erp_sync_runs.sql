-- uses: list_runs, valid_entries
SELECT tenant_id, run_id, service_name, pages, failed_pages, records AS total_records,
       coalesce(valid, 0) AS synced_records, records - coalesce(valid, 0) AS failed_records, started_at, finished_at,
       failed_pages = 0 AS module_ok,
       if(max(failed_pages) OVER (PARTITION BY tenant_id, run_id) = 0, 'complete', 'partial') AS run_result
FROM list_runs
LEFT JOIN (SELECT tenant_id, run_id, service_name, count(*) AS valid FROM valid_entries GROUP BY ALL)
    USING (tenant_id, run_id, service_name)
WHERE service_name IN ('scf_carikart_listele', 'scf_stokkart_listele', 'scf_faturafisi_listele')
