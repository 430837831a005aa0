-- uses: erp_calls
SELECT service_name, coalesce(erp_module, 'UNKNOWN') AS erp_module, coalesce(status_code::TEXT, 'none') AS http_status,
       coalesce(bound::TEXT, '+Inf') AS upper_ms, count(*) FILTER (bound IS NULL OR duration_ms <= bound) AS calls,
       sum(duration_ms)::BIGINT AS total_ms
FROM (
    SELECT *, unnest([5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000, NULL]) AS bound
    FROM erp_calls WHERE duration_ms IS NOT NULL
)
GROUP BY 1, 2, 3, 4
