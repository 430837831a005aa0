SELECT tenant_id, connector, count(*) AS request_count, count(*) FILTER (attempt_no > 1) AS retry_count,
       count(*) FILTER (coalesce(status_code, 401) IN (401, 429)) AS error_count,
       count(*) FILTER (status_code >= 400 AND status_code NOT IN (401, 429)) AS rejected_count,
       100 * (request_count - error_count) / request_count AS success_rate
FROM (SELECT DISTINCT * FROM connector_calls) GROUP BY 1, 2
