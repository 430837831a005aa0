-- uses: distinct_requests
WITH ranked AS (
    SELECT request_id, seq, tenant_id, t.plan_name AS stored, ['starter', 'professional', 'enterprise'] AS paid,
           list_position(paid, tenant_args.plan_name) AS wanted, coalesce(list_position(paid, t.plan_name), 0) AS start
    FROM distinct_requests LEFT JOIN tenants t USING (tenant_id) WHERE command = 'upgrade_plan'
), replayed AS (
    SELECT *, greatest(start, max(wanted) OVER (
               PARTITION BY tenant_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS reached
    FROM ranked
)
SELECT request_id, tenant_id,
       CASE WHEN wanted IS NULL THEN 'invalid_plan' WHEN stored IS NULL THEN 'unknown_tenant'
            WHEN wanted <= reached THEN 'not_higher' ELSE 'upgraded' END AS outcome,
       if(stored IS NOT NULL AND reached > start, paid[reached], stored) AS plan_before,
       if(outcome = 'upgraded', paid[wanted], plan_before) AS plan_after,
       if(outcome = 'upgraded', TIMESTAMP '2024-03-01', NULL) AS subscription_end,
       if(outcome = 'upgraded', [10000, 100000, 1000000][wanted], NULL)::BIGINT AS api_call_limit
FROM replayed
