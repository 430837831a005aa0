-- uses: landed_replies
WITH numbered AS (
    SELECT *, count(*) FILTER (service_name = 'login' AND is_good)
               OVER (PARTITION BY tenant_id ORDER BY called_at, call_id) AS session_no
    FROM landed_replies WHERE connector = 'erp'
), bounded AS (
    SELECT *, first(call_id) OVER (one_session ORDER BY called_at, call_id) AS login_call_id,
           min(called_at) OVER one_session AS started_at,
           min(called_at) FILTER (service_name = 'logout') OVER one_session AS logout_at
    FROM numbered WHERE session_no > 0 WINDOW one_session AS (PARTITION BY tenant_id, session_no)
), ended AS (
    SELECT *, least(logout_at, started_at + INTERVAL 1 HOUR) AS ended_at,
           if(logout_at < started_at + INTERVAL 1 HOUR, 'logout', 'timeout') AS ended_by
    FROM bounded
)
SELECT login_call_id, tenant_id, started_at, ended_at, ended_by,
       count(*) FILTER (service_name NOT IN ('login', 'logout') AND called_at < ended_at) AS calls_within,
       count(*) FILTER (service_name NOT IN ('login', 'logout') AND called_at >= ended_at) AS calls_after
FROM ended GROUP BY ALL
