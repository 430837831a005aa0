-- uses: landed_replies
SELECT tenant_id, code AS reply_code,
       CASE code WHEN '200' THEN 'SUCCESS' WHEN '400' THEN 'INVALID' WHEN '401' THEN 'UNAUTHORIZED'
            WHEN '402' THEN 'LICENSE_ERROR' WHEN '406' THEN 'CREDIT_ERROR' WHEN '419' THEN 'LOGIN_TIMEOUT'
            WHEN '500' THEN 'FAILURE' WHEN '501' THEN 'ERROR' ELSE 'UNKNOWN' END AS code_label,
       count(*) AS calls, count(*) / sum(count(*)) OVER (PARTITION BY tenant_id) AS call_share
FROM (SELECT tenant_id, coalesce(reply_code, 'none') AS code FROM landed_replies WHERE connector = 'erp')
GROUP BY tenant_id, code
