-- uses: distinct_requests
SELECT http_method, url_path, status_code, count(*) AS requests, avg(duration_ms) AS mean_ms,
       quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms, max(duration_ms) AS max_ms
FROM distinct_requests GROUP BY ALL
