-- uses: erp_calls
WITH gaps AS (
    SELECT *, called_at >= lag(called_at) OVER (PARTITION BY tenant_id ORDER BY called_at) + INTERVAL 1 HOUR AS opens
    FROM erp_calls
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tenant_id ORDER BY called_at) AS session_no FROM gaps
)
SELECT tenant_id, min(called_at) AS started_at, max(called_at) AS last_call_at,
       max(called_at) + INTERVAL 1 HOUR AS expires_at, count(*) AS calls,
       count(*) FILTER (service_name = 'login') AS logins
FROM numbered GROUP BY tenant_id, session_no
