-- uses: usage_increments
SELECT tenant_id, resource, grain, date_trunc(grain, occurred_at)::DATE AS period_start, count(*) AS increments,
       sum(amount)::BIGINT AS amount
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM usage_increments) GROUP BY 1, 2, 3, 4
