-- uses: erp_calls
SELECT tenant_id, coalesce(erp_module, 'UNKNOWN') AS erp_module, called_at::DATE AS call_date, count(*) AS calls,
       count(*) FILTER (charge > 0) AS charged_calls, sum(charge) AS credit_used
FROM erp_calls GROUP BY 1, 2, 3
