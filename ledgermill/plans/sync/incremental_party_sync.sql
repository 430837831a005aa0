-- uses: valid_parties
SELECT tenant_id, firm_no, old_mark, count(*) FILTER (is_taken) AS taken, count(*) FILTER (NOT is_taken) AS skipped,
       count(DISTINCT erp_key) FILTER (is_taken) AS taken_keys,
       greatest(old_mark, max(changed_at) FILTER (is_taken)) AS new_mark
FROM (
    SELECT *, old_mark IS NULL OR changed_at IS NULL OR changed_at >= old_mark AS is_taken
    FROM valid_parties
    LEFT JOIN (SELECT tenant_id, firm_no, max(last_sync_at) AS old_mark FROM party_cards GROUP BY ALL)
        USING (tenant_id, firm_no)
    WHERE firm_no IS NOT NULL
)
GROUP BY tenant_id, firm_no, old_mark
