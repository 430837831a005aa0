-- uses: erp_calls
WITH balances AS (
    SELECT *, api_credit - sum(charge) OVER (PARTITION BY tenant_id ORDER BY called_at, call_id) AS balance
    FROM erp_calls JOIN tenants USING (tenant_id) WHERE api_credit IS NOT NULL
)
SELECT call_id, tenant_id, called_at, charge, balance,
       balance * 10 < api_credit
           AND row_number() OVER (PARTITION BY tenant_id, balance * 10 < api_credit ORDER BY called_at, call_id) = 1
           AS raises_alert
FROM balances
