-- uses: usage_increments
WITH daily AS (
    SELECT tenant_id, resource, occurred_at::DATE - DATE '2023-12-01' AS day_no, sum(amount) AS amount
    FROM usage_increments WHERE resource IN ('sms', 'whatsapp', 'api_calls_this_month') AND day_no BETWEEN 0 AND 60
    GROUP BY ALL
), fitted AS (
    SELECT tenant_id, resource, sum(amount)::BIGINT AS total_used, regr_intercept(coalesce(amount, 0), day_no) AS a,
           regr_slope(coalesce(amount, 0), day_no) AS b
    FROM (SELECT *, unnest(range(61)) AS day_no FROM (SELECT DISTINCT tenant_id, resource FROM daily))
    LEFT JOIN daily USING (tenant_id, resource, day_no) GROUP BY ALL
)
SELECT tenant_id, resource, total_used, round(a, 6) AS intercept, round(b, 6) AS slope,
       round(greatest(list_sum([a + b * d FOR d IN range(62, 91)]), 0), 6) AS february_forecast
FROM fitted
