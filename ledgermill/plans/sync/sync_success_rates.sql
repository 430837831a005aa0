-- uses: list_runs
SELECT table_name, started_at::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (failed_pages = 0) AS successful_runs, avg((failed_pages = 0)::INT) AS success_rate,
       sum(records)::BIGINT AS records, avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM list_runs GROUP BY 1, 2
