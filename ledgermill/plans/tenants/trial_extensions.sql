-- uses: distinct_requests
WITH decided AS (
    SELECT request_id, seq, tenant_id, trial_ends_at AS stored_end, coalesce(trial_extended_count, 0) AS used,
           coalesce(tenant_args.extra_days, 14) AS days,
           CASE WHEN is_trial IS NULL THEN 'unknown_tenant' WHEN NOT is_trial THEN 'not_trial'
                WHEN used + row_number() OVER (PARTITION BY tenant_id ORDER BY seq) > 2 THEN 'limit_reached'
                ELSE 'extended' END AS outcome
    FROM distinct_requests LEFT JOIN tenants USING (tenant_id) WHERE command = 'extend_trial'
)
SELECT request_id, tenant_id, outcome,
       if(outcome = 'unknown_tenant', NULL, used + count(*) FILTER (outcome = 'extended') OVER so_far)::INT
           AS extension_count,
       coalesce(coalesce(stored_end, TIMESTAMP '2024-01-31')
                    + to_days((sum(days) FILTER (outcome = 'extended') OVER so_far)::INT), stored_end) AS trial_ends_at
FROM decided WINDOW so_far AS (PARTITION BY tenant_id ORDER BY seq)
